"""Models fitted on silver detail data: baselines, calibration, forecasts, shapes and shifts."""

"""Silver layer analytics. Functions take the silver detail table unless otherwise noted."""

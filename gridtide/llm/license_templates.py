"""Text templates used by the license scan to detect licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license snippet of at least two words. If ``phrase`` is set, it must match word for word."""

    label: str
    text: str
    phrase: bool = False


# The names of the most common licenses.
PHRASES = (
    Template("mit", "MIT License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("gpl", "General Public License", phrase=True),
)

# Distinctive excerpts from standard license notices.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("apache", "www.apache.org/licenses/LICENSE-2.0"),
    Template("gpl", "of the GNU General Public License as published by"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0 International"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = PHRASES + NOTICES

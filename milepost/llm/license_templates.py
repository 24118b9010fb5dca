"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. If `phrase` is set, its words must appear consecutively."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)

# Standard short notices and distinctive sentences from the published license texts.
NOTICES = (
    Template("agpl", "the GNU Affero General Public License"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "a Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl-2.0", "General Public License, version 2"),
    Template("gpl-3.0", "General Public License, version 3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("lgpl", "the GNU Lesser General Public License"),
    Template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "subject to the terms of the Mozilla Public License"),
    Template("mpl", "under the Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

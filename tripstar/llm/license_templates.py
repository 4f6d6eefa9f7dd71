"""Licence names, the ways to state them, the notices that licences ask to copy, and their full texts."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

# SPDX identifier: names under which texts cite the licence.
NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-clause BSD license"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-clause BSD license"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"],
}

# SPDX identifier: title, short name and version.
GNU_LICENCES = {
    "GPL-1.0": ("GNU General Public License", "GPL", "1"),
    "GPL-2.0": ("GNU General Public License", "GPL", "2"),
    "GPL-3.0": ("GNU General Public License", "GPL", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "LGPL", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "AGPL", "3"),
}
GNU_NAMES = ["the {0}, version {2}", "the {0} v{2}", "version {2} of the {0}", "{1} v{2}", "the {1} v{2}", "the GNU {1} v{2}"]
GNU_NOTICES = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {0} version {2} as "
    "published by the Free Software Foundation.",
]

STATEMENTS = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "This software is released under {}.",
]

# One paragraph each, as the licences word them.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
}


class Template(NamedTuple):
    """A text to look for. Only passages that hold all ``needed`` phrases match it,
    so that no other version or licence of nearly the same wording does."""

    licence: str
    text: str
    needed: tuple[str, ...] = ()


def templates() -> list[Template]:
    """Every statement, notice and full text."""
    gnu_names = {licence: [name.format(*words) for name in GNU_NAMES] for licence, words in GNU_LICENCES.items()}
    found = [Template(licence, form.format(name), (f"under {name}",)) for licence, names in (NAMES | gnu_names).items() for name in names for form in STATEMENTS]
    found += [Template(licence, text) for licence, texts in NOTICES.items() for text in texts]
    found += [Template(licence, text.format(*words), (words[0], f"version {words[2]}")) for licence, words in GNU_LICENCES.items() for text in GNU_NOTICES]
    return found + [Template(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licences").glob("*.txt"))]

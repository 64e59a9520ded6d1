"""Templates for detecting common licences: notices, standard headers and full texts.

Long licence texts are stored verbatim in `licence_texts`, in files named by SPDX identifier.
"""

from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """A licence's SPDX identifier and a notice, paragraph or full text to match against."""

    licence: str
    text: str


# Creative Commons condition names by code, and jurisdiction labels by version.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def _build_cc_names(code: str, version: str) -> list[str]:
    conditions = (
        _CC_CONDITIONS[code]
        if version == "4.0"
        else _CC_CONDITIONS[code].replace("NoDerivatives", "NoDerivs")
    )
    return [
        f"CC {code} {version}",
        f"a Creative Commons {conditions} {version} {_CC_VERSIONS[version]} License",
    ]


# Licence names as they appear in notices, keyed by SPDX identifier.
_LICENCE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    **{
        f"CC-{code}-{version}": _build_cc_names(code, version)
        for code in _CC_CONDITIONS
        for version in _CC_VERSIONS
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Common one-line notice formats.
_NOTICE_FORMATS = [
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
]

_GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)

# BSD licence paragraphs. The variants differ in the clauses between the first two and the disclaimer.
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_NOTICES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# MIT and ISC licence paragraphs.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:"
)
_MIT_CONDITIONS = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
    "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
    "OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted"
)
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)

# Grant paragraphs, standard file headers and the "All rights reserved" notice.
_PARAGRAPHS = [
    Template("AGPL-3.0", _GNU_HEADER.format("program", "Affero General Public", 3)),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template("BSD-2-Clause", _BSD_GRANT),
    Template("BSD-3-Clause", _BSD_ENDORSEMENT),
    Template("GPL-2.0", _GNU_HEADER.format("program", "General Public", 2)),
    Template("GPL-3.0", _GNU_HEADER.format("program", "General Public", 3)),
    Template("ISC", f"{_ISC_GRANT}, {_ISC_CONDITION}"),
    Template("LGPL-2.0", _GNU_HEADER.format("library", "Library General Public", 2)),
    Template("LGPL-2.1", _GNU_HEADER.format("library", "Lesser General Public", 2.1)),
    Template("LGPL-3.0", _GNU_HEADER.format("library", "Lesser General Public", 3)),
    Template("LGPL-3.0", _GNU_HEADER.format("program", "Lesser General Public", 3)),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template("MIT", _MIT_GRANT),
    Template(
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

_SHORT_TEXTS = [
    Template("0BSD", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"),
    Template("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_NOTICES} {_BSD_DISCLAIMER}"),
    Template(
        "BSD-3-Clause",
        f"{_BSD_GRANT} {_BSD_NOTICES} 3. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template(
        "BSD-4-Clause",
        f"{_BSD_GRANT} {_BSD_NOTICES} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template("ISC", f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}"),
    Template("MIT", f"{_MIT_GRANT} {_MIT_CONDITIONS}"),
]

_LONG_TEXTS = {
    entry.name.removesuffix(".txt"): entry.read_text(encoding="utf-8")
    for entry in sorted(
        files(__package__).joinpath("licence_texts").iterdir(),
        key=lambda entry: entry.name,
    )
}

# The clause that AGPL-3.0 adds to GPL-3.0. The AGPL-3.0 text is not bundled, so it is approximated by combining the two.
_AFFERO_CLAUSE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of "
    "this License, if you modify the Program, your modified version must prominently offer all users interacting with "
    "it remotely through a computer network (if your version supports such interaction) an opportunity to receive the "
    "Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
    "charge, through some standard or customary means of facilitating copying of software."
)

TEMPLATES = (
    *(
        Template(licence, notice.format(name))
        for licence in _LICENCE_NAMES
        for name in _LICENCE_NAMES[licence]
        for notice in _NOTICE_FORMATS
    ),
    *(
        Template(licence, f"SPDX-License-Identifier: {licence}")
        for licence in _LICENCE_NAMES
    ),
    *_PARAGRAPHS,
    *_SHORT_TEXTS,
    *(Template(licence, text) for licence, text in _LONG_TEXTS.items()),
    Template("AGPL-3.0", f"{_LONG_TEXTS['GPL-3.0']} {_AFFERO_CLAUSE}"),
)

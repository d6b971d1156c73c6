"""Text templates for common licenses and license notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# Full license texts are identified by their title and opening lines.
_APACHE_OPENING = """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use, reproduction,
and distribution as defined by Sections 1 through 9 of this document."""

_MOZILLA_OPENING = """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or
legal entity that creates, contributes to the creation of, or owns Covered Software."""

_CC0_OPENING = """Creative Commons Legal Code CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES
NOT PROVIDE LEGAL SERVICES."""

_GNU_OPENING = """{name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc., {address} Everyone is
permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."""

_BOSTON = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_ONLINE = "https://fsf.org/"


class _GnuLicense(NamedTuple):
    name: str
    version: str
    date: str
    address: str


_GNU_LICENSES = {
    "GPL-2.0": _GnuLicense("GNU General Public License", "2", "June 1991", _BOSTON),
    "GPL-3.0": _GnuLicense("GNU General Public License", "3", "29 June 2007", _ONLINE),
    "LGPL-2.1": _GnuLicense(
        "GNU Lesser General Public License", "2.1", "February 1999", _BOSTON
    ),
    "LGPL-3.0": _GnuLicense(
        "GNU Lesser General Public License", "3", "29 June 2007", _ONLINE
    ),
    "AGPL-3.0": _GnuLicense(
        "GNU Affero General Public License", "3", "19 November 2007", _ONLINE
    ),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0"),
    *(
        (spdx, f"the {gnu.name}, version {gnu.version}")
        for spdx, gnu in _GNU_LICENSES.items()
    ),
    *((spdx, f"the GNU {spdx}") for spdx in _GNU_LICENSES),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS.items()
    ),
]
_SPDX_IDENTIFIERS = [
    *(
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "MPL-2.0",
        "CC0-1.0",
        "Unlicense",
    ),
    *(f"CC-{code}-4.0" for code in _CREATIVE_COMMONS),
    *(
        f"{spdx}{suffix}"
        for spdx in _GNU_LICENSES
        for suffix in ("", "-only", "-or-later")
    ),
]
# SPDX identifiers tokenize to the same words as common short names, such as GPLv3 and CC BY 4.0.
_SHORT_NAMES = [
    *zip(_SPDX_IDENTIFIERS, _SPDX_IDENTIFIERS),
    *((f"{spdx}-or-later", f"{spdx}+") for spdx in _GNU_LICENSES),
]
SPDX_TAG = "SPDX-License-Identifier:"

TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("MPL-2.0", _MOZILLA_HEADER),
    Template("Unlicense", _UNLICENSE),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template("Apache-2.0", _APACHE_OPENING),
    Template("MPL-2.0", _MOZILLA_OPENING),
    Template("CC0-1.0", _CC0_OPENING),
    *(
        Template(spdx, _GNU_OPENING.format(**gnu._asdict()))
        for spdx, gnu in _GNU_LICENSES.items()
    ),
    *(
        Template(f"{spdx}-or-later", _GNU_HEADER.format(**gnu._asdict()))
        for spdx, gnu in _GNU_LICENSES.items()
    ),
    *(
        Template(spdx, f"Licensed under {name}.")
        for spdx, name in _LICENSE_NAMES + _SHORT_NAMES
    ),
    *(
        Template(spdx, f"{label} {name}")
        for spdx, name in _SHORT_NAMES
        for label in (SPDX_TAG, "License:")
    ),
)

# Keyword prefilter: a license statement must contain a word starting with one of these patterns.
CUES = (
    "licen[cs]|copyright|rights|permission|redistribut|warrant|unencumbered|commons"
    r"|\b(?:spdx|apache|[al]?gpl|(?:cc|bsd|mpl)(?:\b|v?[0-9]))"
)

# Words that distinguish licenses or reverse their terms. Adding or removing one changes the meaning of the text.
DECISIVE_WORDS = frozenset(
    """no not non never neither except only without advertising under
    mit isc bsd apache mozilla mpl gnu lesser library affero gpl lgpl agpl later + unlicense
    cc nc nd sa attribution noncommercial noderivatives sharealike""".split()
)

# Patterns that negate a license statement when they precede it in the same clause.
NEGATIONS = r"not|never|cannot|\w+n['’]t|neither|nor|none|nothing|no\W+(?:longer|part|portion)|formerly|previously"

# Patterns that restrict a license statement when they follow it in the same sentence. NON_COMMERCIAL is ignored
# for licenses that are already non-commercial.
NON_COMMERCIAL = (
    r"(?:non\W*|not\W+for\W+)commercial(?:\W+(?:uses?|purposes?))?(?:\W+only)?"
)
RESTRICTIONS = (
    r"(?:uses?|purposes?)\W+only|only\W+(?:for|if|to)|(?:personal|educational|academic|evaluation|internal)\W+use"
    r"|(?:except|unless)(?!(?:\W+\w+){0,3}?\W+(?:otherwise|noted|stated|compliance))"
)

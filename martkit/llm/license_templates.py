"""Text templates for licence detection, labelled with SPDX identifiers."""

from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class LicenseTemplate:
    """A template that matches one ``form`` of a licence.

    The form is the full 'text', the 'heading' of a long licence, its standard 'notice', a one-line
    'statement' or 'claim', or an SPDX 'tag'. A passage matches only if it contains every phrase in
    ``required``, which disambiguates templates that differ only by name or version.
    """

    license: str
    form: str
    wording: str
    required: tuple[str, ...] = ()


def load_license_templates(folder: str) -> list[LicenseTemplate]:
    """Load full-text templates from files named by licence ID, as in the SPDX licence list."""
    return [
        LicenseTemplate(
            path.name.removesuffix(".txt"), "text", path.read_text(encoding="utf-8")
        )
        for path in sorted(Path(folder).iterdir())
    ]


_WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Full texts of the short licences, excluding titles and copyright lines.
LICENSE_TEXTS = {
    "MIT": f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
{_WARRANTY_DISCLAIMER.format("AUTHORS OR COPYRIGHT HOLDERS")}""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(
        """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written
permission."""
    ),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no
event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.""",
    "Unlicense": f"""This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.
{_WARRANTY_DISCLAIMER.format("AUTHORS")}""",
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
the {0} as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for
more details.
You should have received a copy of the {0} along with this program."""

# The name, version and date of each GNU licence.
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
}

# The name and version that must appear in the heading or notice of a long licence.
_IDENTIFYING_PHRASES = {
    "Apache-2.0": ("Apache License", "version 2.0"),
    "MPL-1.1": ("Mozilla Public License", "version 1.1"),
    "MPL-2.0": ("Mozilla Public License", "version 2.0"),
    "CC0-1.0": ("CC0 1.0",),
    "Artistic-1.0": ("Artistic License",),
    **{
        spdx_id: (name, f"version {version}")
        for spdx_id, (name, version, _) in _GNU_LICENSES.items()
    },
}

# Opening lines of the long licences.
LICENSE_HEADINGS = {
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION""",
    "MPL-1.1": 'MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. "Commercial Use" means',
    "MPL-2.0": 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each',
    "CC0-1.0": """Creative Commons Legal Code CC0 1.0 Universal
CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM""",
    "Artistic-1.0": 'The "Artistic License" Preamble The intent of this document is to state',
    **{
        spdx_id: f"{name} Version {version}, {date} Copyright (C)"
        for spdx_id, (name, version, date) in _GNU_LICENSES.items()
    },
}

# Standard file header notices for the long licences.
LICENSE_NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1
(the "License"); you may not use this file except in compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
    **{
        spdx_id: _GNU_NOTICE.format(*metadata)
        for spdx_id, metadata in _GNU_LICENSES.items()
        if "GPL" in spdx_id
    },
}

# Creative Commons licence terms, keyed by abbreviation.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Prefixes and licence names that are combined into one-line statements.
_STATEMENT_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "Available under",
    "Text is available under",
    "Licensed under the terms of",
)
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx_id, "the {}, {}".format(*_IDENTIFYING_PHRASES[spdx_id]))
        for spdx_id in _GNU_LICENSES
    ),
    *(
        (f"CC-{terms}-{version}", name)
        for terms, full_name in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
        for name in (
            f"CC {terms} {version}",
            f"a Creative Commons {full_name} {version} License",
        )
    ),
)

_SPDX_IDS = sorted({*LICENSE_TEXTS, *LICENSE_HEADINGS, *dict(_LICENSE_NAMES), "MIT-0"})

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, "text", text)
        for spdx_id, text in LICENSE_TEXTS.items()
    ),
    *(
        LicenseTemplate(spdx_id, "heading", text, _IDENTIFYING_PHRASES[spdx_id])
        for spdx_id, text in LICENSE_HEADINGS.items()
    ),
    *(
        LicenseTemplate(spdx_id, "notice", text, _IDENTIFYING_PHRASES[spdx_id])
        for spdx_id, text in LICENSE_NOTICES.items()
    ),
    *(
        LicenseTemplate(
            spdx_id, "statement", f"{prefix} {name}", ("under", name.removeprefix("a "))
        )
        for spdx_id, name in _LICENSE_NAMES
        for prefix in _STATEMENT_PREFIXES
    ),
    *(
        LicenseTemplate(
            spdx_id,
            "tag",
            f"SPDX-License-Identifier: {spdx_id}",
            (f"Identifier {spdx_id}",),
        )
        for spdx_id in _SPDX_IDS
    ),
    LicenseTemplate("LicenseRef-Proprietary", "claim", "All rights reserved"),
)

"""Default text and notice templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text to match against. A match is reported only if it includes all ``required`` words.

    ``opening`` is the prefix that identifies the licence when the rest of the text, such as a disclaimer, is shared
    with other licences. If set, it alone determines whether there is a match. Coverage and span use the full text.
    """

    license: str
    kind: str
    text: str
    required: str = ""
    opening: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_UNLICENSE_REST = """In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the
public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
https://unlicense.org/"""

# GNU licences as (SPDX id, name qualifier, version).
_GNU_FAMILY = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
# Creative Commons licence variants and the full names of their terms.
_CREATIVE_COMMONS_FAMILY = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def _build_full_text_template(
    license_id: str, opening: str, remaining_text: str, required: str = ""
) -> LicenseTemplate:
    return LicenseTemplate(
        license_id, "text", f"{opening} {remaining_text}", required, opening
    )


def default_templates() -> list[LicenseTemplate]:
    """Return templates for common software and content licences, labelled by SPDX id, plus "All rights reserved"."""
    templates = [
        LicenseTemplate("MIT", "text", _MIT),
        LicenseTemplate("MIT", "notice", "Released under the MIT License", "MIT"),
        _build_full_text_template("ISC", _ISC, _ISC_DISCLAIMER, "provided"),
        _build_full_text_template("BSD-2-Clause", _BSD_TWO_CLAUSES, _BSD_DISCLAIMER),
        LicenseTemplate(
            "BSD-2-Clause", "notice", "Licensed under the BSD 2-Clause License", "BSD 2"
        ),
        _build_full_text_template(
            "BSD-3-Clause",
            f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
            _BSD_DISCLAIMER,
            "endorse",
        ),
        LicenseTemplate(
            "BSD-3-Clause", "notice", "Licensed under the BSD 3-Clause License", "BSD 3"
        ),
        LicenseTemplate("Apache-2.0", "text", _APACHE, "Apache"),
        LicenseTemplate(
            "Apache-2.0",
            "notice",
            "Licensed under the Apache License, Version 2.0",
            "Apache 2",
        ),
        LicenseTemplate("MPL-2.0", "text", _MOZILLA, "Mozilla"),
        _build_full_text_template(
            "Unlicense", _UNLICENSE, _UNLICENSE_REST, "unencumbered"
        ),
        LicenseTemplate(
            "CC0-1.0",
            "notice",
            "Dedicated to the public domain under CC0 1.0 Universal",
            "CC0",
        ),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved",
            "notice",
            "All rights reserved",
            "All rights reserved",
        ),
    ]
    for license_id, qualifier, version in _GNU_FAMILY:
        name = f"GNU {qualifier} General Public License"
        required = f"GNU {qualifier} {version}"
        templates.append(
            LicenseTemplate(
                license_id, "text", _GNU.format(name=name, version=version), required
            )
        )
        notice = f"This work is licensed under the {name}, version {version}"
        templates.append(LicenseTemplate(license_id, "notice", notice, required))
    for terms in _CREATIVE_COMMONS_FAMILY:
        license_id = f"CC-{terms}-4.0"
        name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        templates.append(
            LicenseTemplate(
                license_id, "notice", f"Licensed under CC {terms} 4.0", f"CC {terms} 4"
            )
        )
        notice = f"This work is licensed under a Creative Commons {name} 4.0 International License"
        templates.append(LicenseTemplate(license_id, "notice", notice, f"{name} 4"))
    spdx_ids = sorted(
        {
            template.license
            for template in templates
            if not template.license.startswith("LicenseRef")
        }
    )
    return templates + [
        LicenseTemplate(
            spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
        )
        for spdx_id in spdx_ids
    ]

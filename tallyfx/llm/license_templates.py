"""Standard texts of common licenses and license notices, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The reference text for one form of a license.

    ``form`` is ``terms`` (full text), ``grant`` (grant clauses), ``title``, ``header``, ``notice`` or ``tag``.
    """

    license: str
    form: str
    wording: str


# License grant clauses, as published.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} 3. {_BSD_ENDORSEMENT}",
    "BSD-4-Clause": f"{_BSD_GRANT} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications,
    and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software
    must not be misrepresented; you must not claim that you wrote the original software.""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
    software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
    distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit
    third-parties to whom the Software is furnished to do so, all subject to the following:""",
}

# Full texts of the same licenses, with a placeholder for the grant clauses.
_BSD_TERMS = """{} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE"""
_LIABILITY_SUFFIX = "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
_TERMS = {
    "MIT": f"""{{}} {_NO_WARRANTY} AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
    ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, {_LIABILITY_SUFFIX}""",
    "ISC": """{} THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
    INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
    SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
    PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
    WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": _BSD_TERMS,
    "BSD-4-Clause": _BSD_TERMS,
    "Unlicense": f"""{{}} In jurisdictions that recognize copyright laws, the author or authors of this software
    dedicate any and all copyright interest in the software to the public domain. We make this dedication for the
    benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an
    overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law.
    {_NO_WARRANTY} AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, {_LIABILITY_SUFFIX}""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
    be held liable for any damages arising from the use of this software. {} If you use this software in a product, an
    acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions
    must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may
    not be removed or altered from any source distribution.""",
    "BSL-1.0": f"""{{}} The copyright notices in the Software and this entire statement, including the above license
    grant, this restriction and the following disclaimer, must be included in all copies of the Software, in whole or
    in part, and all derivative works of the Software, unless such copies or derivative works are solely in the form of
    machine-executable object code generated by a source language processor. {_NO_WARRANTY}, TITLE AND
    NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY
    DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, {_LIABILITY_SUFFIX}""",
}

# Titles of licenses whose full text is many pages long.
_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
}

# Source file headers recommended by the licenses.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_HEADERS = (
    {
        "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at""",
        "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at""",
    }
    | {
        f"{spdx_id}-or-later": _GNU_HEADER.format(*parts)
        for spdx_id, parts in _GNU_LICENSES.items()
    }
)

# License names as they appear in one-line notices.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-4-Clause", "the BSD 4-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx_id, "the GNU {} Public License, version {}".format(*parts))
        for spdx_id, parts in _GNU_LICENSES.items()
    ),
    *((spdx_id, "the {}v{}".format(*spdx_id.split("-"))) for spdx_id in _GNU_LICENSES),
    *(
        (f"CC-{code}-{version}", alias)
        for code, name in _CREATIVE_COMMONS.items()
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
        for alias in (
            f"CC {code} {version}",
            f"a Creative Commons {name} {version} {jurisdiction} License",
        )
    ),
)

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, "terms", text.format(_GRANTS[spdx_id]))
        for spdx_id, text in _TERMS.items()
    ),
    *(LicenseTemplate(spdx_id, "grant", text) for spdx_id, text in _GRANTS.items()),
    *(LicenseTemplate(spdx_id, "title", text) for spdx_id, text in _TITLES.items()),
    *(LicenseTemplate(spdx_id, "header", text) for spdx_id, text in _HEADERS.items()),
    *(
        LicenseTemplate(spdx_id, "notice", f"under {alias}")
        for spdx_id, alias in _NAMES
    ),
    *(
        LicenseTemplate(spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _TERMS | _HEADERS | _GNU_LICENSES
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved."),
)

# Adding or removing one of these words changes which license is meant or what it permits.
DECISIVE_WORDS = frozenset(
    "no not never without except only lesser library affero nc nd sa noncommercial noderivatives sharealike".split()
)

# Every template contains one of these keywords, so texts without any can be skipped.
LICENSE_PREFILTER_PATTERN = (
    r"licen[cs]|copyright|permission|gplv|\brights\b|public\W+domain|\bcc0?\b"
)

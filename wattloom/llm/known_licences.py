"""Built-in licence catalogue: full texts of short licences and one-line notices that declare a licence.

IDs follow the SPDX licence list. Longer licences are loaded from files with ``licences.read_catalogue``.
"""

from itertools import product

# Licence body texts, excluding titles and copyright lines.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
MOZILLA_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
GNU_GRANT = """\
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""

# SPDX ID -> (kind, version), as written in the GNU licence header of a source file.
GNU_LICENCES = {
    "AGPL-3.0-or-later": ("Affero General", "3"),
    "GPL-2.0-or-later": ("General", "2"),
    "GPL-3.0-or-later": ("General", "3"),
    "LGPL-2.0-or-later": ("Library General", "2"),
    "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"),
}

FULL_TEXTS = {
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": f"{BSD_CONDITIONS}\n{BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_CONDITIONS}\n{BSD_ENDORSEMENT}\n{BSD_DISCLAIMER}",
    "ISC": ISC,
    "MIT": MIT,
    "MPL-2.0": MOZILLA_HEADER,
}

# Common names for each licence, keyed by SPDX ID.
LICENCE_NAMES = {
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
} | {
    f"CC-{terms}-{version}": [f"CC {terms} {version}"]
    for terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
    for version in ("3.0", "4.0")
}

# Notices follow the template "<subject> <verb> under [the] <licence name>".
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed", "released", "distributed")

RIGHTS_RESERVED = "All rights reserved."


def known_licences() -> list[dict[str, str]]:
    """Return the built-in catalogue as records with ``licence`` and ``text`` keys."""
    entries = [("LicenseRef-All-Rights-Reserved", RIGHTS_RESERVED), *FULL_TEXTS.items()]
    for licence, names in LICENCE_NAMES.items():
        titles = [f"{article} {name}" for article, name in product(("", "the"), names)]
        entries.append((licence, f"SPDX-License-Identifier: {licence}"))
        entries += [
            (licence, " ".join(words))
            for words in product(NOTICE_SUBJECTS, NOTICE_VERBS, ["under"], titles)
        ]
        if licence in FULL_TEXTS:
            entries += [
                (licence, f"{title}\n\n{FULL_TEXTS[licence]}") for title in titles
            ]
    for (licence, (kind, version)), work_type in product(
        GNU_LICENCES.items(), ("program", "library", "file")
    ):
        entries.append((licence, f"SPDX-License-Identifier: {licence}"))
        entries.append(
            (licence, GNU_GRANT.format(work=work_type, kind=kind, version=version))
        )
    return [{"licence": licence, "text": text} for licence, text in entries]

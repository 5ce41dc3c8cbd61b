"""Notice templates and short names used to detect common public licences.

Keys are SPDX identifiers where available. Matching ignores case and punctuation.
Double square brackets mark the key phrases that distinguish a licence from related ones.
"""

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software"""
_MIT_REST = """
    and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE_OPENING = """
    Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_REST = """
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ADVERTISING = """
    [[All advertising materials]] mentioning features or use of this software must display the
    following acknowledgement: This product includes software developed by the organization."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be
    [[used to endorse or promote]] products derived from this software without specific prior
    written permission."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, [[provided that the above copyright notice]] and this permission notice
    appear in all copies."""

_ZLIB = """
    This software is provided 'as-is', without any express or implied warranty. In no event will the
    authors be held liable for any damages arising from the use of this software. Permission is
    granted to anyone to use this software for any purpose, including commercial applications, and
    to alter it and redistribute it freely, subject to the following restrictions:"""

_BOOST = """
    Permission is hereby granted, free of charge, to any person or organization obtaining a copy of
    the software and accompanying documentation covered by this license (the "Software") to use,
    reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative
    works of the Software"""

_MOZILLA = """
    This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. If a
    copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_OPENING = """
    is free software: you can redistribute it and/or modify it under the terms of the [[{name}]] as
    published by the Free Software Foundation, either [[version {version} of the License]]"""
_GNU_REST = """
    or (at your option) any later version. This program is distributed in the hope that it will be
    useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
    FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_NOTICES = {
    "MIT": [_MIT_GRANT, _MIT_GRANT + _MIT_REST],
    "Apache-2.0": [_APACHE_OPENING, _APACHE_OPENING + _APACHE_REST],
    "BSD-2-Clause": [_BSD_CONDITIONS, "BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": [
        f"{_BSD_CONDITIONS} 3. {_BSD_ENDORSEMENT}",
        "BSD 3-Clause",
        "3-Clause BSD",
    ],
    "BSD-4-Clause": [f"{_BSD_CONDITIONS} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}"],
    "0BSD": [],
    "ISC": [_ISC],
    "Zlib": [_ZLIB],
    "BSL-1.0": [_BOOST],
    "MPL-2.0": [_MOZILLA],
    "Unlicense": [_UNLICENSE],
    "CC0-1.0": ["CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
}

# Licences referenced by name and version.
_VERSIONED = {
    "Apache-1.1": ("Apache License", "1.1"),
    "Apache-2.0": ("Apache License", "2.0"),
    "BSL-1.0": ("Boost Software License", "1.0"),
    "EPL-1.0": ("Eclipse Public License", "1.0"),
    "EPL-2.0": ("Eclipse Public License", "2.0"),
    "MPL-1.1": ("Mozilla Public License", "1.1"),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
}
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_templates() -> dict[str, list[str]]:
    templates = {spdx_id: list(texts) for spdx_id, texts in _NOTICES.items()}
    for spdx_id, (name, version) in (_VERSIONED | _GNU).items():
        aliases = [
            f"{name} {prefix}{version}" for prefix in ("version ", "v", "v. ", "")
        ]
        templates.setdefault(spdx_id, []).extend(aliases)
    for spdx_id, (name, version) in _GNU.items():
        notices = (_GNU_OPENING, _GNU_OPENING + _GNU_REST)
        templates[spdx_id] += [
            notice.format(name=name, version=version) for notice in notices
        ]
        templates[spdx_id] += [spdx_id, f"{spdx_id.partition('-')[0]}v{version}"]
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        for version in ("2.0", "3.0", "4.0"):
            templates[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                f"Creative Commons {terms} {version}",
                f"creativecommons.org/licenses/{code}/{version}",
            ]
    for name, texts in templates.items():
        texts += [
            f"SPDX-License-Identifier: {name}",
            f"License: {name}",
            f"{name} License",
        ]
    return templates | {"All-rights-reserved": ["All rights reserved"]}


TEMPLATES = _build_templates()

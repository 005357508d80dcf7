"""Phrases and templates used to detect public licences. Matching ignores case and punctuation."""

# Phrases that count as a licence mention anywhere in a text, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licence names as they appear in short notices, keyed by label.
_LICENCE_NAMES = {
    "agpl": ["the GNU Affero General Public License"],
    "apache": ["the Apache License"],
    "cc-by": ["CC BY", "a Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "a Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-nd": [
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "cc-by-nc-sa": [
        "CC BY-NC-SA",
        "a Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "cc-by-nd": ["CC BY-ND", "a Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "a Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0"],
    "gpl": ["the GNU General Public License"],
    "isc": ["the ISC License"],
    "lgpl": ["the GNU Lesser General Public License"],
    "mit": ["the MIT License"],
    "mpl": ["the Mozilla Public License"],
}
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

# Labels that are a prefix of the licence's SPDX identifier.
_SPDX_IDS = (
    "agpl",
    "apache",
    "bsd-2-clause",
    "bsd-3-clause",
    "cc0",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)

# The standard notices of the long licences, and the operative text of the short ones.
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free
    Software Foundation, either version 3 of the License, or (at your option) any later version. This program is
    distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details.
"""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License.
"""
_MPL_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
    SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
    OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {0} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
    EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
    PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means.
"""

TEMPLATES = (
    ("agpl", _GNU_NOTICE.format("GNU Affero General Public License")),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", _APACHE_NOTICE),
    ("bsd-2-clause", _BSD.format("")),
    ("bsd-3-clause", _BSD.format(_BSD_THIRD_CLAUSE)),
    ("gpl", _GNU_NOTICE.format("GNU General Public License")),
    ("isc", _ISC),
    ("lgpl", _GNU_NOTICE.format("GNU Lesser General Public License")),
    ("mit", _MIT),
    ("mpl", _MPL_NOTICE),
    ("unlicense", _UNLICENSE),
    *(
        (label, f"{prefix} {name}")
        for label, names in _LICENCE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *((label, f"SPDX-License-Identifier: {label}") for label in _SPDX_IDS),
)

"""Default ``(label, text)`` patterns for license detection. Matching ignores case and punctuation."""

from __future__ import annotations

# Phrases that mention a license by name.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Public texts and standard file headers of widely used licenses.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or
copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
The software is provided "as is" and the author disclaims all warranties with regard to this software including all
implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct,
indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an
action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of
this software.
"""
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of
this software, even if advised of the possibility of such damage.
"""
BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but without any warranty; without even the implied
warranty of merchantability or fitness for a particular purpose. See the {name} for more details.
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
# Labels that are also prefixes of the corresponding SPDX identifiers.
SPDX_LABELS = (
    "mit",
    "isc",
    "bsd-2-clause",
    "bsd-3-clause",
    "apache",
    "gpl",
    "lgpl",
    "agpl",
    "mpl",
    "unlicense",
    "cc0",
)

TEMPLATES = (
    ("mit", MIT),
    ("isc", ISC),
    ("bsd-2-clause", BSD.format(third_clause="")),
    ("bsd-3-clause", BSD.format(third_clause=BSD_THIRD_CLAUSE)),
    ("apache", APACHE_HEADER),
    *((label, GNU_HEADER.format(name=name)) for label, name in GNU_NAMES.items()),
    ("mpl", MPL_HEADER),
    ("unlicense", UNLICENSE_GRANT),
    ("mit", "under the MIT License"),
    ("apache", "under the Apache License"),
    ("mpl", "under the Mozilla Public License"),
    *((label, f"under the {name}") for label, name in GNU_NAMES.items()),
    *(
        (label, f"Creative Commons {name}")
        for label, name in CREATIVE_COMMONS_NAMES.items()
    ),
    *(
        (label, f"{label} {version}")
        for label in CREATIVE_COMMONS_NAMES
        for version in CREATIVE_COMMONS_VERSIONS
    ),
    ("cc0", "CC0 1.0"),
    *((label, f"SPDX-License-Identifier: {label}") for label in SPDX_LABELS),
    ("all-rights-reserved", "All rights reserved"),
)

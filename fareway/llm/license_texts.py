"""Wordings by which texts state their licence: a label for each, with its templates."""

from __future__ import annotations

#: Short phrases that name a licence wherever they stand.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_NOTICE = """
you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_PUBLIC_DOMAIN = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

TEMPLATES = {
    "mit": [_MIT_GRANT, _MIT_DISCLAIMER, "released under the MIT License", "licensed under the MIT License"],
    "bsd": [_BSD_CONDITIONS, "licensed under the BSD License"],
    "isc": [_ISC_GRANT],
    "apache": [_APACHE_NOTICE, "licensed under the Apache License, Version 2.0"],
    "gpl": [
        _GNU_NOTICE.format(name="", version="2"),
        _GNU_NOTICE.format(name="", version="3"),
        "licensed under the GNU General Public License",
    ],
    "lgpl": [
        _GNU_NOTICE.format(name="Lesser", version="2.1"),
        _GNU_NOTICE.format(name="Lesser", version="3"),
        "licensed under the GNU Lesser General Public License",
    ],
    "agpl": [_GNU_NOTICE.format(name="Affero", version="3"), "licensed under the GNU Affero General Public License"],
    "mpl": [_MPL_NOTICE],
    "public_domain": [_PUBLIC_DOMAIN],
    "cc_by": ["licensed under CC BY", "licensed under a Creative Commons Attribution License"],
    "cc_by_sa": ["licensed under CC BY-SA", "licensed under a Creative Commons Attribution-ShareAlike License"],
    "cc_by_nc": ["licensed under CC BY-NC", "licensed under a Creative Commons Attribution-NonCommercial License"],
    "cc_by_nd": ["licensed under CC BY-ND", "licensed under a Creative Commons Attribution-NoDerivatives License"],
    "cc_by_nc_sa": ["licensed under CC BY-NC-SA", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License"],
    "cc_by_nc_nd": ["licensed under CC BY-NC-ND", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License"],
}

"""Published text of common license notices and short licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    wording: str


_GNU_NOTICE = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

# Identifier, kind of work, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "program", "GNU General Public License", "2"),
    ("GPL-3.0", "program", "GNU General Public License", "3"),
    ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "GNU Affero General Public License", "3"),
)

# Short and long names of the Creative Commons 4.0 licenses.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""

_MIT_DISCLAIMER = """
    The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to
    the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the
    authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract,
    tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the
    Software.
"""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_ISC_DISCLAIMER = """
    The software is provided "as is" and the author disclaims all warranties with regard to this software including all
    implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct,
    indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in
    an action of contract, negligence or other tortious action, arising out of or in connection with the use or
    performance of this software.
"""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
    whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the
    use of this software, even if advised of the possibility of such damage.
"""

# Licenses are listed both with and without their disclaimer, because the terms are often quoted alone.
_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "Released under the MIT License."),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", _MIT + _MIT_DISCLAIMER),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("ISC", _ISC + _ISC_DISCLAIMER),
    LicenseTemplate("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-2-Clause", _BSD + _BSD_DISCLAIMER),
    LicenseTemplate("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    LicenseTemplate("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
    LicenseTemplate("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        LicenseTemplate(
            identifier, wording.format(work=work, name=name, version=version)
        )
        for identifier, work, name, version in _GNU_LICENSES
        for wording in (
            "This work is licensed under the {name}, version {version}.",
            "Distributed under the terms of the {name}, version {version}.",
            _GNU_NOTICE,
        )
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-4.0", wording)
        for short_name, long_name in _CREATIVE_COMMONS
        for wording in (
            f"Licensed under CC {short_name} 4.0.",
            f"This work is licensed under a Creative Commons {long_name} 4.0 International License.",
        )
    ),
    LicenseTemplate(
        "CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

_SPDX_IDENTIFIERS = dict.fromkeys(
    template.license
    for template in _TEXT_TEMPLATES
    if not template.license.startswith("LicenseRef")
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}")
        for name in _SPDX_IDENTIFIERS
    ),
)

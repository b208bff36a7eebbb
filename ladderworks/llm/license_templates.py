"""Text templates for common licences and licence notices, by SPDX identifier.

Phrases between « and » distinguish a template from those of similar licences, so they are required for a match.
"""

_MIT_GRANT = """Permission is hereby granted, «free of charge», to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software «without restriction», including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT = f"""{_MIT_GRANT} The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. The software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other liability,
whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use
or other dealings in the software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software «for any purpose with or without fee»
is hereby granted, «provided that» the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {more_clauses} This software is provided by the copyright holders and contributors "as is" and any express
or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
«endorse or promote» products derived from this software without specific prior written permission."""

_BSD_ADVERTISING = """All «advertising materials» mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""

_COMPLIANCE = (
    '(the "License"); you may not use this file except in compliance with the License.'
)

_CC0_WAIVER = """«Affirmer hereby» overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and
surrenders all of Affirmer's Copyright and Related Rights"""

_LGPL_3_OPENING = """This version of the «GNU Lesser» General Public License incorporates the terms and conditions of
«version 3» of the GNU General Public License, supplemented by the additional permissions listed below."""

_GNU = "«GNU {kind} General» Public License"
_GNU_GRANT = f"This program is free software: you can redistribute it and/or modify it under the terms of the {_GNU}"

# The GNU licence title, followed by its "only" and "or later" notices.
_GNU_TEMPLATES = [
    _GNU + " «Version {version}, {date}»",
    _GNU_GRANT + " «version {version}» as published by the Free Software Foundation.",
    _GNU_GRANT
    + " as published by the Free Software Foundation, either «version {version}» of the License, or "
    "(at your option) any later version.",
]

_GNU_LICENSES = {
    "GPL-1.0": {"kind": "", "version": "1", "date": "February 1989"},
    "GPL-2.0": {"kind": "", "version": "2", "date": "June 1991"},
    "GPL-3.0": {"kind": "", "version": "3", "date": "29 June 2007"},
    "LGPL-2.0": {"kind": "Library", "version": "2", "date": "June 1991"},
    "LGPL-2.1": {"kind": "Lesser", "version": "2.1", "date": "February 1999"},
    "LGPL-3.0": {"kind": "Lesser", "version": "3", "date": "29 June 2007"},
    "AGPL-3.0": {"kind": "Affero", "version": "3", "date": "19 November 2007"},
}

_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

_NAMES = [
    ("MIT", "«the MIT License»"),
    ("ISC", "«the ISC License»"),
    *[
        (f"BSD-{clauses}-Clause", f"the «BSD {clauses}-Clause» License")
        for clauses in (2, 3, 4)
    ],
    ("Apache-2.0", "the «Apache License», Version «2.0»"),
    *[
        (f"MPL-{version}", f"the «Mozilla Public» License «{version}»")
        for version in ("1.1", "2.0")
    ],
    ("CC0-1.0", "«CC0 1.0»"),
    *[
        (spdx_id, f"the {_GNU}, «version {{version}}»".format(**params))
        for spdx_id, params in _GNU_LICENSES.items()
    ],
    *[
        (f"CC-{code}-{version}", name)
        for code, terms in _CC_TERMS.items()
        for version, scope in _CC_VERSIONS.items()
        for name in (
            f"«CC {code} {version}»",
            f"a «Creative Commons {terms} {version}» {scope} License",
        )
    ],
]

_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# (SPDX identifier, template text) pairs. A licence can have several templates.
TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", _MIT_GRANT),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", _BSD.format(more_clauses="")),
    ("BSD-3-Clause", _BSD.format(more_clauses=f"3. {_BSD_ENDORSEMENT}")),
    (
        "BSD-4-Clause",
        _BSD.format(more_clauses=f"3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}"),
    ),
    ("Apache-2.0", "«Apache License» «Version 2.0», January 2004"),
    ("Apache-2.0", f"Licensed under the «Apache License», Version «2.0» {_COMPLIANCE}"),
    (
        "MPL-1.1",
        f"The contents of this file are subject to the «Mozilla Public» License Version «1.1» {_COMPLIANCE}",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the «Mozilla Public» License, v. «2.0».",
    ),
    ("CC0-1.0", _CC0_WAIVER),
    (
        "Unlicense",
        "This is «free and unencumbered» software released into the «public domain».",
    ),
    (RIGHTS_RESERVED, "«All rights reserved»."),
    ("LGPL-3.0", _LGPL_3_OPENING),
    *[
        (spdx_id, template.format(**params))
        for spdx_id, params in _GNU_LICENSES.items()
        for template in _GNU_TEMPLATES
    ],
    *[
        (f"CC-{code}-4.0", f"«Commons {terms} 4.0 International Public» License")
        for code, terms in _CC_TERMS.items()
    ],
    *[
        (spdx_id, f"{prefix} {name}")
        for spdx_id, name in _NAMES
        for prefix in _NOTICE_PREFIXES
    ],
    *[
        (spdx_id, f"«SPDX-License-Identifier: {spdx_id}»")
        for spdx_id in [*dict(_NAMES), "Unlicense"]
    ],
)

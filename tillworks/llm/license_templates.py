"""Text templates for detecting common licences, keyed by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# The names used for each licence in notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Keywords that identify a licence or variant, and words that negate a statement. A passage must
# agree with a template on these and on version numbers, regardless of their overall similarity.
LICENSE_NAME_WORDS = """
    affero apache artistic attribution bsd cc eclipse gnu isc lesser mit
    mozilla nc nd noderivatives noderivs noncommercial sa sharealike""".split()
NEGATIONS = "neither never no nor not isn aren".split()

NOTICE_FORMATS = [
    "Licensed under {name}.",
    "Released under {name}.",
    "Distributed under the terms of {name}.",
    "This work is licensed under {name}.",
]

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

# The BSD licences have no title and differ by one clause, so their full texts are also matched.
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

# Standard headers, and the title or grant at the start of each licence's full text.
LICENSE_PASSAGES = {
    "AGPL-3.0": [
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        GNU_HEADER.format(kind="Affero General", version="3"),
    ],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    "Artistic-2.0": ["The Artistic License 2.0"],
    "BSD-2-Clause": [f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        f"{BSD_CONDITIONS} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}",
        BSD_THIRD_CLAUSE,
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-1.0": ["GNU GENERAL PUBLIC LICENSE Version 1, February 1989"],
    "GPL-2.0": [
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        GNU_HEADER.format(kind="General", version="2"),
    ],
    "GPL-3.0": [
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        GNU_HEADER.format(kind="General", version="3"),
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""
    ],
    "LGPL-2.0": [
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        GNU_HEADER.format(kind="Library General", version="2"),
    ],
    "LGPL-2.1": [
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        GNU_HEADER.format(kind="Lesser General", version="2.1"),
    ],
    "LGPL-3.0": [
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        GNU_HEADER.format(kind="Lesser General", version="3"),
    ],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:"""
    ],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ],
}

# This is not a licence and often appears alongside one, so it applies only if no licence matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

DEFAULT_TEMPLATES = (
    *(
        Template(spdx, notice_format.format(name=name))
        for spdx in LICENSE_NAMES
        for name in LICENSE_NAMES[spdx]
        for notice_format in NOTICE_FORMATS
    ),
    *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in LICENSE_NAMES | LICENSE_PASSAGES
    ),
    *(
        Template(spdx, text)
        for spdx in LICENSE_PASSAGES
        for text in LICENSE_PASSAGES[spdx]
    ),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
)

"""Standard licence texts and notices, by SPDX identifier, as their publishers word them.

Braces mark the words that tell a licence from its relatives: a match must have them all, with nothing between.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

APACHE = """Licensed under {the Apache License, Version 2.0} (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of {{the {name}}}
as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""

_GNU_LICENSES = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]

GPL = _GNU.format(name="GNU General Public License", version="3")

MIT_0 = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished {to do so. THE SOFTWARE IS PROVIDED} "AS IS"."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with """
_ADVERTISING = """{the distribution. All advertising materials} mentioning features or use of this software must display
the following acknowledgement: This product includes software developed by the organization. """
_ENDORSEMENT = """Neither the name} of the copyright holder nor the names of its contributors may be used to {endorse or
promote products} derived from this software without specific prior written permission. """

BSD_2 = _BSD + "{the distribution. THIS SOFTWARE IS PROVIDED} BY"
BSD_3 = _BSD + "{the distribution. " + _ENDORSEMENT + "THIS SOFTWARE IS PROVIDED BY"
BSD_4 = _BSD + _ADVERTISING + "{" + _ENDORSEMENT + "THIS SOFTWARE IS PROVIDED BY"

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, {provided that the above copyright notice} and this permission notice appear in all copies."""

ZERO_BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
{hereby granted. THE SOFTWARE IS PROVIDED} "AS IS"."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions"""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software"""

MPL = """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not
distributed with this file, You can obtain one at"""

#: Names that notices give a licence; one that is part of another's is told apart by what stands before it.
_NAMES = [
    ("MIT", "MIT License"),
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    *((license, f"{name}, version {version}") for license, name, version, _ in _GNU_LICENSES),
]

_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = [
    ("MIT", MIT),
    ("MIT-0", MIT_0),
    ("Apache-2.0", APACHE),
    ("Apache-2.0", "{Apache License Version 2.0, January 2004} http://www.apache.org/licenses/ TERMS AND CONDITIONS"),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_3),
    ("BSD-4-Clause", BSD_4),
    ("ISC", ISC),
    ("0BSD", ZERO_BSD),
    ("Zlib", ZLIB),
    ("Unlicense", UNLICENSE),
    ("BSL-1.0", BOOST),
    ("MPL-2.0", MPL),
    ("MPL-2.0", "{Mozilla Public License Version 2.0} 1. Definitions 1.1. Contributor"),
    ("CC0-1.0", "{CC0 1.0 Universal}"),
    *((license, _GNU.format(name=name, version=version)) for license, name, version, _ in _GNU_LICENSES),
    *((license, f"{{{name} Version {version}, {date}}}") for license, name, version, date in _GNU_LICENSES),
    *((license, f"{verb} under {{the {name}}}.") for license, name in _NAMES for verb in ("Licensed", "Released", "Distributed")),
    *((license, f"This work is licensed under {{the {name}}}.") for license, name in _NAMES),
    *((f"CC-{kind}-{v}", f"Licensed under {{CC {kind} {v}}}.") for kind in _CC for v in _CC_VERSIONS),
    *((f"CC-{kind}-{v}", f"licensed under a {{Creative Commons {name} {v}}}") for kind, name in _CC.items() for v in _CC_VERSIONS),
]

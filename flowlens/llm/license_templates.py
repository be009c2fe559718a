"""Licence templates: whole licences, their usual notices, and sentences that name them.

All versions of a licence have the same sentences, so that the version decides
which of them is most similar. A sentence has five words or more: to shorter
ones, "licensed under the" alone would be similar enough.
"""

from __future__ import annotations

from importlib.resources import files

#: Names of licences in the sentence "Licensed under the ...", by SPDX identifier.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "AFL-3.0": ["Academic Free License 3.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "NCSA": ["University of Illinois/NCSA Open Source License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "OSL-3.0": ["Open Software License 3.0"],
    "Unlicense": ["Unlicense License"],
    "WTFPL": ["WTFPL License", "Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib License"],
}
#: Licences that are named with their version.
VERSIONS = {
    "Apache": (["Apache License"], ["1.0", "1.1", "2.0"]),
    "Artistic": (["Artistic License"], ["1.0", "2.0"]),
    "CDDL": (["Common Development and Distribution License"], ["1.0", "1.1"]),
    "EPL": (["Eclipse Public License"], ["1.0", "2.0"]),
    "EUPL": (["European Union Public Licence"], ["1.0", "1.1", "1.2"]),
    "MPL": (["Mozilla Public License"], ["1.0", "1.1", "2.0"]),
}
#: GNU licences, whose identifiers tell whether later versions may be chosen; the first version stands for none.
GNU = {
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], ["2.1", "3.0"]),
    "LGPL-": (["GNU Library General Public License"], ["2.0"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "GFDL": (["GNU Free Documentation License", "GFDL"], ["1.1", "1.2", "1.3"]),
}
LATER = ["or later", "or any later version", "or (at your option) any later version"]
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, {version}. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
{name} for more details."""
GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the {name},
Version {version} published by the Free Software Foundation"""
#: Creative Commons licences by the part of their identifiers after "CC-".
CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: Notices as their publishers word them.
NOTICES = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under
the License."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring
rights to this work."""),
]


def _gnu(key: str, names: list[str], versions: list[str]):
    key = key.rstrip("-")
    for name in names:
        # A long name needs a longer sentence, or the name alone is similar enough.
        long = len(name.split()) > 2
        start = "Is licensed under the" if long else "Licensed under the"
        yield f"{key}-{versions[0]}-or-later", f"{start} {name}." if long else f"{start} {name} license."
        for version in versions:
            only, later, short = f"{key}-{version}-only", f"{key}-{version}-or-later", version.removesuffix(".0")
            forms = [f"{start} {name} {v}" for v in (f"version {short}", f"v{short}", f"v{version}", version)]
            if len(name.split()) == 4:
                forms += [f"{name}, version {short}", f"{name} {version}"]
            for form in dict.fromkeys(forms):
                yield only, f"{form}."
                yield from ((later, f"{form} {more}.") for more in LATER)
            if len(name.split()) == 1:
                for verb in ("Licensed", "Released", "Distributed"):
                    yield only, f"{verb} under the {name}v{short} license."
                    yield later, f"{verb} under the {name}v{short} or later."
            if name != names[0]:
                continue
            if key == "GFDL":
                yield only, GFDL_NOTICE.format(name=name, version=f"{version} as")
                yield later, GFDL_NOTICE.format(name=name, version=f"{version} or any later version")
            else:
                for notice in (GNU_NOTICE, GNU_NOTICE.split(" This program is distributed")[0]):
                    yield only, notice.format(name=name, version=f"version {short} of the License")
                    yield later, notice.format(
                        name=name, version=f"either version {short} of the License, or (at your option) any later version"
                    )


def _templates():
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
    yield from NOTICES
    for key, names in NAMES.items():
        yield from ((key, f"Licensed under the {name}.") for name in names)
        yield from ((key, f"Released under the {name}.") for name in names)
    for key, (names, versions) in VERSIONS.items():
        for name in names:
            for version in versions:
                yield f"{key}-{version}", f"Licensed under the {name}, Version {version}."
                yield f"{key}-{version}", f"Licensed under the {name} {version}."
                yield f"{key}-{version}", f"Licensed under the {key} {version} license."
    for key, (names, versions) in GNU.items():
        yield from _gnu(key, names, versions)
    for key, name in CC.items():
        for version, scope in CC_VERSIONS.items():
            yield f"CC-{key}-{version}", f"Licensed under CC {key} {version}."
            yield f"CC-{key}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License."
            yield f"CC-{key}-{version}", f"Creative Commons {name} {version} {scope} Public License"


#: Pairs of an SPDX identifier and a text.
TEMPLATES = list(_templates())

"""The wordings by which texts state their license: whole texts, file headers and one-line notices."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple


class Wording(NamedTuple):
    """A license's SPDX name (without ``-only`` or ``-or-later``), a text that states it, and words that text cannot do without."""

    license: str
    text: str
    telling: str = ""


# Names in one-line notices.  One without a version stands for the whole family.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "0BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal License", "CC0 1.0 License"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "Unlicense": ["Unlicense License", "The Unlicense"],
    "Zlib": ["zlib License"],
}
GNU = {
    "GPL": ("General Public License", ["1", "2", "3"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("Affero General Public License", ["3"]),
}
PHRASES = [
    "Licensed under the {}",
    "Licensed under {}",
    "Released under the {}",
    "Distributed under the {}",
    "Distributed under the terms of the {}",
    "Available under the {}",
    "Either of {}",
    "Or {}",
    "Or the {}",
    "This work is licensed under the {}",
    "This project is licensed under the {} - see the LICENSE file for details",
]
COMMON = {"the", "license", "version", "v", "v."}

COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}

GNU_HEADERS = [
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version} "
    "as published by the Free Software Foundation.",
]
GNU_WARRANTY = (
    " This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of the "
    "GNU {name} along with this {work}"
)
GNU_ENDINGS = [
    ". If not, see <https://www.gnu.org/licenses/>.",
    "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
]
APACHE_TERMS = (
    " (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under "
    "the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
    "License for the specific language governing permissions and limitations under the License."
)
MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
HEADERS = [
    Wording("Apache-2.0", "Licensed under the Apache License, Version 2.0" + APACHE_TERMS, "Apache 2.0"),
    Wording(
        "Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed "
        "with this work for additional information regarding copyright ownership. The ASF licenses this file to you under the Apache "
        "License, Version 2.0" + APACHE_TERMS,
        "Apache 2.0",
    ),
    Wording("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "BSD-style"),
    Wording("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.", "MIT-style"),
    Wording(
        "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)",
        "Boost",
    ),
    Wording(
        "CC0-1.0",
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to "
        "the public domain worldwide. This software is distributed without any warranty.",
    ),
    Wording(
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
        "available at https://www.eclipse.org/legal/epl-2.0/",
        "Eclipse 2.0",
    ),
    Wording(
        "EPL-1.0",
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
        "Eclipse v1.0",
    ),
    Wording("MPL-2.0", MOZILLA, "Mozilla 2.0"),
    Wording(
        "MPL-2.0",
        MOZILLA + " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla 2.0",
    ),
]


def _one_line(license: str, name: str) -> list[Wording]:
    telling = " ".join(w for w in name.replace(",", "").split() if w.lower() not in COMMON) or name
    return [Wording(license, phrase.format(name), telling) for phrase in PHRASES]


def _gnu() -> list[Wording]:
    found = []
    for family, (name, versions) in GNU.items():
        found += _one_line(family, f"GNU {name}") + _one_line(family, f"GNU {family}")
        for version in versions:
            license = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            for form in (f"GNU {name}, version {version}", f"GNU {name} v{version}", f"GNU {name} v{version}.0", f"GNU {family}v{version}", f"{family}v{version}"):
                found += _one_line(license, form)
            for form in (f"GNU {family} v{version}", f"GNU {family} version {version}", f"{family} v{version}", f"{family} version {version}"):
                found += _one_line(license, form)
            for work in ("program", "library") if family == "LGPL" else ("program",):
                for opening in GNU_HEADERS:
                    for rest in ("", *(GNU_WARRANTY + ending for ending in GNU_ENDINGS)):
                        found.append(Wording(license, (opening + rest).format(work=work, name=name, version=version), f"GNU {version}"))
    return found


def short_names() -> dict[str, str]:
    """Names such as ``gplv3`` that labels give besides those of SPDX."""
    return {
        f"{family.lower()}{mark}{version}": f"{family}-{version}" if "." in version else f"{family}-{version}.0"
        for family, (_, versions) in GNU.items() for version in versions for mark in ("v", "-v", "-", "")
    }


def _commons(whole: str) -> list[Wording]:
    """Notices of the Creative Commons licenses, and their whole texts, which differ in the title and a few clauses."""
    found = []
    for code, title in COMMONS.items():
        found.append(Wording(f"CC-{code}-4.0", whole.replace(COMMONS["BY-SA"], title), title))
        for version, place in COMMONS_VERSIONS.items():
            license = f"CC-{code}-{version}"
            found += [Wording(license, f"{start} CC {code} {version}.", f"{code} {version}") for start in ("Licensed under", "This work is licensed under")]
            full = f"Creative Commons {title} {version} {place} License."
            found += [Wording(license, f"{start} {full}", f"{title} {version}") for start in ("Licensed under a", "This work is licensed under a")]
    return found


def known_wordings() -> list[Wording]:
    """Every wording; a whole text comes from the file of its license's name, further wordings follow a plus sign."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("chainsift.llm").joinpath("license_texts").iterdir()}
    commons = _commons(texts.pop("CC-BY-SA-4.0"))
    whole = [Wording(name.split("+")[0], text) for name, text in sorted(texts.items())]
    lines = [w for license, names in NAMES.items() for name in names for w in _one_line(license, name)]
    return [*whole, *HEADERS, *lines, *_gnu(), *commons]

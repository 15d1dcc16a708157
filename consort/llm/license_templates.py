"""Built-in licence templates (names, standard notices and full texts), keyed by SPDX identifier."""

from __future__ import annotations

from importlib import resources

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Identifier prefix for a licence family that is named without a version.
UNVERSIONED_PREFIX = "LicenseRef-Unversioned-"

# Published licence texts and their recommended file header notices.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms
of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# The clause that the Affero licence adds to version 3 of the General Public License.
_AFFERO_CLAUSE = """Remote Network Interaction. Notwithstanding any other provision of this License,
if you modify the Program, your modified version must prominently offer all users interacting with
it remotely through a computer network (if your version supports such interaction) an opportunity to
receive the Corresponding Source of your version by providing access to the Corresponding Source
from a network server at no charge, through some standard or customary means of facilitating copying
of software."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

# The GNU licences with their versions, and the elements of Creative Commons licences.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.0", "2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CREATIVE_COMMONS_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def get_default_templates() -> dict[str, list[str]]:
    """Return the template texts for each built-in licence. Add other licences as needed."""
    templates = {
        "Apache-2.0": ["Apache-2.0", "Apache License, Version 2.0", _APACHE],
        "Artistic-1.0-Perl": ["Artistic License"],
        "Artistic-2.0": ["Artistic-2.0", "Artistic License 2.0"],
        "BSD-2-Clause": ["BSD 2-Clause License", _BSD.format(clause="")],
        "BSD-3-Clause": ["BSD 3-Clause License", _BSD.format(clause=_BSD_THIRD_CLAUSE)],
        "BSL-1.0": ["BSL-1.0", "Boost Software License, Version 1.0"],
        "CC0-1.0": ["CC0 1.0 Universal", "CC0 Public Domain Dedication"],
        "EPL-2.0": ["EPL-2.0", "Eclipse Public License 2.0"],
        "GFDL-1.2": ["GFDL-1.2", "GNU Free Documentation License 1.2"],
        "GFDL-1.3": ["GFDL-1.3", "GNU Free Documentation License 1.3"],
        "ISC": ["ISC License", "License: ISC", "under ISC", _ISC],
        "MIT": ["MIT License", "License: MIT", "under MIT", _MIT],
        "MPL-1.1": ["MPL-1.1", "Mozilla Public License Version 1.1"],
        "MPL-2.0": ["MPL-2.0", "Mozilla Public License Version 2.0", _MOZILLA],
        "Unlicense": ["The Unlicense", _UNLICENSE],
        f"{UNVERSIONED_PREFIX}Apache": ["Apache License"],
        f"{UNVERSIONED_PREFIX}BSD": ["BSD License"],
        ALL_RIGHTS_RESERVED: ["All rights reserved"],
    }
    for family, (name, versions) in _GNU_LICENSES.items():
        templates[UNVERSIONED_PREFIX + family] = [
            name,
            f"{family} License",
            f"under {family}",
        ]
        for version in versions:
            notice = _GNU.format(name=name, version=version)
            templates[f"{family}-{version}"] = [
                f"{family}-{version}",
                f"{name} {version}",
                notice,
            ]
    lgpl_texts = templates["LGPL-2.0"]
    lgpl_texts += [
        text.replace("Lesser", "Library") for text in lgpl_texts if "Lesser" in text
    ]
    for elements in ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]:
        name = "-".join(
            _CREATIVE_COMMONS_ELEMENTS[element] for element in elements.split("-")
        )
        for version in ["3.0", "4.0"]:
            identifier = f"CC-{elements}-{version}"
            templates[identifier] = [
                identifier,
                f"Creative Commons {name} {version} License",
            ]
    for identifier, text in load_full_license_texts().items():
        templates[identifier].append(text)
    return templates


def load_full_license_texts() -> dict[str, str]:
    """Load the published texts from ``license_texts`` and derive the AGPL text from the GPL."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files
    }
    agpl_text = texts["GPL-3.0"].replace("GNU General", "GNU Affero General")
    agpl_text = agpl_text.replace("13. Use with", f"13. {_AFFERO_CLAUSE} Use with")
    return {"AGPL-3.0": agpl_text, **dict(sorted(texts.items()))}

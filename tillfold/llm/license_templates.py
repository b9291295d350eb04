"""Default licence text and notice templates for the licence scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text to match, with the ``name`` and ``version`` that distinguish it from similar licences.

    A notice is just a generic prefix followed by the name and version, so it cannot match without them.
    """

    license_id: str
    text: str
    name: str = ""
    version: str = ""
    is_notice: bool = False


# SPDX identifiers mapped to the licence names used in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
# Versioned licence families, as (short name, full name, versions).
_LICENSE_FAMILIES = [
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
]
# The six Creative Commons licences, and their versions.
_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
]

# The standard text of the short licences, and the standard headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
a copy of the MPL was not distributed with this file, You can obtain one at"""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""


def build_default_templates() -> list[LicenseTemplate]:
    """Build templates for the standard texts and for every combination of notice prefix and licence name."""
    templates = [
        LicenseTemplate("MIT", _MIT),
        LicenseTemplate("ISC", _ISC),
        LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
        LicenseTemplate(
            "BSD-3-Clause",
            f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
            "endorse or promote",
        ),
        LicenseTemplate("Unlicense", _UNLICENSE),
        LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache License"),
        LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla Public License"),
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
    aliases_by_id = dict(_LICENSE_NAMES)
    for abbrev, full_name, versions in _LICENSE_FAMILIES:
        for version in versions:
            license_id = f"{abbrev}-{version}"
            short_ver = version.removesuffix(".0")
            names = [
                f"{full_name}, version {version}",
                f"{full_name}, version {short_ver}",
                f"{full_name} {version}",
            ]
            names += [
                f"{full_name} v{short_ver}",
                f"{abbrev} {version}",
                f"{abbrev} v{short_ver}",
                f"{abbrev}v{short_ver}",
            ]
            aliases_by_id[license_id] = [f"the {name}" for name in dict.fromkeys(names)]
            if abbrev.endswith("GPL"):
                header = _GNU_HEADER.format(name=full_name, version=short_ver)
                templates.append(
                    LicenseTemplate(license_id, header, full_name, short_ver)
                )
    for abbrev, full_name in _CC_VARIANTS.items():
        for version in _CC_VERSIONS:
            name = f"Creative Commons {full_name} {version}"
            aliases_by_id[f"CC-{abbrev}-{version}"] = [f"a {name}", f"the {name}"]
    for license_id, aliases in aliases_by_id.items():
        tag = f"SPDX-License-Identifier: {license_id}"
        templates.append(LicenseTemplate(license_id, tag, license_id, is_notice=True))
        for alias in (license_id, *aliases):
            name, _, version = (
                alias.removeprefix("the ").removeprefix("a ").partition(", version ")
            )
            for prefix in _NOTICE_PREFIXES:
                templates.append(
                    LicenseTemplate(
                        license_id, f"{prefix} {alias}", name, version, is_notice=True
                    )
                )
    return templates

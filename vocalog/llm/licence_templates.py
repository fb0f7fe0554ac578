"""Built-in licence templates: generated one-line notices and the standard wording of common licences."""

from itertools import product
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence notice to match. `name` is the phrase within `wording` that distinguishes it from other licences.

    Set `stands_alone` for templates such as headings, which would only be a mention if they appeared inside a sentence.
    """

    licence: str
    wording: str
    name: str
    stands_alone: bool = False


# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "Licensed under the terms of",
)

# Maps each SPDX identifier (or family name, for unversioned notices) to the aliases used in notices.
_LICENCE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": (
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "GPL": ("the GNU General Public License",),
    "GPL-2.0": (
        "the GNU General Public License, version 2",
        "the GNU General Public License v2",
        "the GPLv2",
    ),
    "GPL-3.0": (
        "the GNU General Public License, version 3",
        "the GNU General Public License v3",
        "the GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License",),
    "LGPL-2.0": ("the GNU Library General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("the Unlicense",),
}

# Maps Creative Commons abbreviations to their full names.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses and file headers, as published by the licence stewards.
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""
_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
_MPL_TEXT = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
_UNLICENSE_TEXT = (
    "This is free and unencumbered software released into the public domain."
)
_GNU_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""
_GNU_VARIANTS = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:"""


def builtin_templates() -> list[LicenceTemplate]:
    aliases_by_licence = dict(_LICENCE_NAMES)
    for (abbrev, full_name), (version, scope) in product(
        _CREATIVE_COMMONS_VARIANTS.items(),
        [("3.0", "Unported"), ("4.0", "International")],
    ):
        long_alias = f"a Creative Commons {full_name} {version} {scope} License"
        aliases_by_licence[f"CC-{abbrev}-{version}"] = (
            f"CC {abbrev} {version}",
            long_alias,
        )
    templates = [
        LicenceTemplate(
            "All-Rights-Reserved", "All rights reserved.", "rights reserved"
        ),
        LicenceTemplate("MIT", _MIT_TEXT, "hereby granted, free of charge"),
        LicenceTemplate("ISC", _ISC_TEXT, "fee is hereby granted"),
        LicenceTemplate("Apache-2.0", _APACHE_TEXT, "Apache License, Version 2.0"),
        LicenceTemplate(
            "BSD", _BSD_TEXT, "Redistribution and use in source and binary forms"
        ),
        LicenceTemplate("MPL-2.0", _MPL_TEXT, "Mozilla Public License, v. 2.0"),
        LicenceTemplate("Unlicense", _UNLICENSE_TEXT, "unencumbered software"),
    ]
    for licence, (kind, version) in _GNU_VARIANTS.items():
        wording = _GNU_TEXT.format(kind=kind, version=version)
        templates.append(
            LicenceTemplate(
                licence,
                wording,
                wording[wording.index("GNU") : wording.index(" the License, or")],
            )
        )
    for licence, aliases in aliases_by_licence.items():
        templates.append(
            LicenceTemplate(
                licence, f"SPDX-License-Identifier: {licence}", f"Identifier: {licence}"
            )
        )
        templates.append(
            LicenceTemplate(
                licence, f"License: {licence}", f"License: {licence}", stands_alone=True
            )
        )
        for alias in aliases:
            name = alias.removeprefix("the ").removeprefix("a ")
            headings = [f"The {name}", f"License: {name}", *[name] * (" " in name)]
            templates += [
                LicenceTemplate(licence, f"{prefix} {alias}", name)
                for prefix in _NOTICE_PREFIXES
            ]
            templates += [
                LicenceTemplate(licence, heading, name, stands_alone=True)
                for heading in headings
            ]
    return templates

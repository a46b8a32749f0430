"""Training data for the licence classifier: names, notices, grant templates and hard negatives."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """Templates for a licence family: its common ``names`` and ``passages`` from its notices."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Common names of widely used licences, and excerpts from their published notices.
FAMILIES = {
    "Apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache-2.0",
            "Apache Software License",
        ),
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "License: MIT",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-3.0",
            "GPL-2.0",
            "GPLv2",
            "GPLv3",
        )
    ),
    "LGPL": LicenseFamily(
        ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0")
    ),
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3")
    ),
    "CC-BY": LicenseFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "Creative Commons Attribution 4.0 International License",
        ),
        ("creativecommons.org/licenses/by/4.0",),
    ),
    "CC-BY-SA": LicenseFamily(
        ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
        ("creativecommons.org/licenses/by-sa/4.0",),
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ),
        ("creativecommons.org/licenses/by-nc/4.0",),
    ),
    "CC-BY-ND": LicenseFamily(
        ("CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives"),
        ("creativecommons.org/licenses/by-nd/4.0",),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "may not be reproduced without prior written permission",
        ),
    ),
}

# Sentence templates with a placeholder for the licence name. The wording is family-agnostic.
GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}, version 2 or later.",
    "Text is available under a {}; additional terms may apply.",
    "You can redistribute it and/or modify it under the {}, version 3.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
)

# Licences outside the known families, which should be classified as unknown.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License 2.0",
    "Artistic License",
    "Open Government Licence 3.0",
    "Boost Software License 1.0",
    "same terms as the original",
)

# Sentences that use words from licence names in unrelated contexts.
HARD_NEGATIVES = (
    "She renewed her driving license in a public office.",
    "Researchers at MIT released a study.",
    "Er kam mit dem Zug.",
    "The Apache web server logs all requests.",
    "The general public was not admitted.",
    "Send it by mail and cc the office.",
    "All seats are reserved for human rights observers.",
    "Creative writing on the tragedy of the commons needs attribution.",
    "GNU and BSD tools differ in version 3.0.",
    "Mozilla bought a public domain name.",
)

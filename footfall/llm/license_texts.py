"""Training text and matching templates for the licence classifier. All licence texts here are public."""

from __future__ import annotations

UNKNOWN = "unknown"
NO_LICENSE = "none"

# Templates for notices that declare a licence by name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under the {}.",
    "This project is licensed under the terms of the {}.",
    "Released under the {}.",
    "Distributed under the {}. See the LICENSE file for details.",
    "The text is available under the {}; additional terms may apply.",
    "This article is published under a {} license.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "{}-licensed",
    "The library is {} licensed.",
    "This software is {}.",
    "Code is {}.",
    "Dual-licensed under the {} or the ? License, at your option.",
    "The contents of this file are subject to the {}.",
)

# Templates for statements that a licence does not apply.
NEGATED_TEMPLATES = (
    "Not licensed under {}.",
    "This work is not licensed under the {}.",
    "It was never released under the {}.",
    "These files are no longer distributed under the terms of the {}.",
    "The images are not available under the {}.",
    "This software is not {}.",
)

# Templates and licences held out from training, so the model is calibrated on unseen text, as real notices will be.
CALIBRATION_TEMPLATES = (
    "You may use it according to the {}.",
    "We publish our sources under the {}.",
    "All content on this site is provided under the {}, unless stated otherwise.",
    "Widget is open source software, covered by the {}.",
)
CALIBRATION_LICENSES = (
    "Boost Software License 1.0",
    "zlib License",
    "SIL Open Font License",
    "European Union Public Licence",
    "Server Side Public License",
    "Open Database License",
    "Academic Free License 3.0",
    "Common Development and Distribution License",
)


def _gnu_names(abbreviation: str, *versions: str) -> tuple[str, ...]:
    """Return the abbreviations and SPDX identifiers for the given versions of a GNU licence."""
    formats = ("{}v{}", "{}-{}", "{}-{}-only", "{}-{}-or-later")
    return (
        f"GNU {abbreviation}",
        abbreviation,
        *(fmt.format(abbreviation, version) for version in versions for fmt in formats),
    )


# Common names and SPDX identifiers for each licence family.
LICENSE_NAMES = {
    "apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ),
    "mit": ("MIT License", "MIT", "Expat License"),
    "bsd": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "New BSD License",
        "BSD-style license",
        "BSD",
    ),
    "isc": ("ISC License", "ISC"),
    "gpl": (
        "GNU General Public License, version 3",
        "GNU General Public License v2.0",
        "GNU General Public License",
        *_gnu_names("GPL", "2", "3", "3.0"),
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        *_gnu_names("LGPL", "2.1", "3"),
    ),
    "agpl": (
        "GNU Affero General Public License, version 3",
        *_gnu_names("AGPL", "3", "3.0"),
    ),
    "mpl": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License 1.1",
        "Mozilla Public License",
        "MPL-2.0",
    ),
    "epl": ("Eclipse Public License v1.0", "Eclipse Public License 2.0", "EPL-2.0"),
    "cc-by": (
        "CC BY 4.0",
        "CC-BY-3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC-BY-SA-3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC-BY-ND-3.0",
        "Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC-BY-NC-ND-3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "CC0-1.0",
        "Creative Commons Zero",
        "Unlicense",
    ),
    # "?" is a placeholder for any out-of-vocabulary word, i.e. one that appears in no other template.
    UNKNOWN: (
        "? License",
        "? ? License",
        "? License, Version 2.0",
        "? Public License",
        "? General Public License, version 3",
        "? Software License 1.0",
        "GNU ? ? License",
        "? 4.0",
    ),
}

# Regexes that match each family's name. Order matters: if two match at the same position, the first takes precedence.
_GNU_PATTERN = r"(?:GNU\W+)?(?:{}General\W+Public\W+Licen[cs]e|{}GPL(?:v\d)?)"
_CREATIVE_COMMONS_PATTERN = r"(?:CC\W+BY|Creative\W+Commons\W+Attribution)"
FAMILY_PATTERNS = {
    "apache": "Apache",
    "mit": "MIT|Expat",
    "bsd": "BSD",
    "isc": "ISC",
    "lgpl": _GNU_PATTERN.format(r"(?:Lesser|Library)\W+", "L"),
    "agpl": _GNU_PATTERN.format(r"Affero\W+", "A"),
    "gpl": _GNU_PATTERN.format("", ""),
    "mpl": r"Mozilla\W+Public|MPL",
    "epl": r"Eclipse\W+Public|EPL",
    "cc-by-nc": rf"{_CREATIVE_COMMONS_PATTERN}\W+(?:NC|NonCommercial)",
    "cc-by-sa": rf"{_CREATIVE_COMMONS_PATTERN}\W+(?:SA|ShareAlike)",
    "cc-by-nd": rf"{_CREATIVE_COMMONS_PATTERN}\W+(?:ND|NoDerivatives)",
    "cc-by": _CREATIVE_COMMONS_PATTERN,
    "public-domain": "CC0|Unlicense",
}

# Characteristic sentences of each family's full text or standard header.
LICENSE_PASSAGES = {
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version.",
            f"You should have received a copy of the {name} along with this program.",
        )
        for family, name in (
            ("gpl", "GNU General Public License"),
            ("lgpl", "GNU Lesser General Public License"),
            ("agpl", "GNU Affero General Public License"),
        )
    },
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which accompanies this distribution",
    ),
    "cc-by": (
        "This is an open access article distributed under the terms of the Creative Commons Attribution License, "
        "which permits unrestricted use, distribution, and reproduction in any medium",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright ? ?. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ),
    # Generic clauses shared by many licences.
    UNKNOWN: (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability",
        "The name of the author may not be used to endorse or promote products derived from this software.",
        'This software is provided "as is" and without any express or implied warranties, including, without '
        "limitation, the implied warranties of merchantability and fitness for a particular purpose.",
    ),
}

# Sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "She renewed her driving license at the public office in town.",
    "The restaurant is licensed to serve wine under the new rules.",
    "He studied at MIT before he joined a software company.",
    "The Apache helicopter landed under the bridge.",
    "We run the Apache web server, version 2.0, on a BSD machine.",
    "A gnu is an antelope that the general public may see at the zoo.",
    "The House of Commons debated the rights of all creative workers.",
    "All seats are reserved for those who paid the fee.",
    "The prisoner was released under the terms of an amnesty.",
    "Mozilla published a new version of its browser during the eclipse.",
    "Please cc me on any copy of this file that you have received.",
    "This work is distributed among the members of the project.",
    "Permission was granted, free of charge, to use the hall for any purpose.",
    "The source of this article is not available; see the following list for details.",
    "You should register the domain name before the text is made public.",
    "The program is governed by a foundation, and additional conditions may apply to it.",
    "Without the written notice required by law, no part of the agreement can be changed.",
    "Either form of the code can be used with or without the library.",
    "The photograph is not in the public domain.",
    "The novel was never dedicated to the public domain.",
    "Er kommt mit dem Zug.",
)


def build_notices_by_family() -> dict[str, list[str]]:
    """Return the example notices for each family: every name and template combination, plus its passages."""
    return {
        family: [
            template.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for template in NOTICE_TEMPLATES
        ]
        + [*LICENSE_PASSAGES.get(family, ())]
        for family in {**LICENSE_NAMES, **LICENSE_PASSAGES}
    }

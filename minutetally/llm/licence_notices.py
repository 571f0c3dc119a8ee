"""Licence notice templates for matching, and training examples for the classifier."""

import random
from collections.abc import Iterator
from itertools import product

UNKNOWN = "unknown"

# Common names for each licence family.
LICENCE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPLv3", "AGPL-3.0"],
    "Apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0"],
    "BSD": [
        "BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "3-clause BSD license",
        "BSD-style license",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC-BY-3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC-BY-ND",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC-BY-SA",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "GFDL": ["GNU Free Documentation License", "GFDL"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-3.0",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPLv3", "LGPL-2.1"],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0 Universal", "CC0", "Unlicense"],
}

# Notice sentences with a placeholder for the licence name.
NOTICE_TEMPLATES = [
    "Licensed under the {}.",
    "This work is licensed under the {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "Published under the {}.",
    "Available under the {}.",
    "Use is subject to the terms of the {}.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by a {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]

# Standard sentences that identify a family without naming it.
STANDARD_NOTICES = {
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
}

# Synthetic hard negatives: lines that accompany or resemble notices but identify no family.
_FILLER_LINES = [
    "Copyright 2019 The Authors.",
    "Copyright (c) 2021 Example Ltd.",
    "See the LICENSE file for details.",
    "You may not use this file except in compliance with the License.",
    "Version 3 of this work was published in the spring.",
    "The software comes without any warranty.",
    "We reserved a table and read about civil rights.",
    "She studied at MIT and later worked for the general public.",
    "The Apache web server is listening on this domain.",
    "Creative writing is taught on the commons, free of charge.",
    "A fishing license is required under state law.",
    "Release 2.0 and release 4.0 were written by all of us.",
]
_UNKNOWN_LICENCE_NAMES = [
    "Vendor License",
    "Eclipse Public License 2.0",
    "Artistic License",
    "ISC",
    "same terms",
]


def templates() -> Iterator[tuple[str, str]]:
    """Yield a ``(family, text)`` pair for every known notice."""
    for family, names in LICENCE_NAMES.items():
        yield from (
            (family, template.format(name))
            for name, template in product(names, NOTICE_TEMPLATES)
        )
    for family, notices in STANDARD_NOTICES.items():
        yield from ((family, notice) for notice in notices)


def generate_examples(per_family: int = 150) -> Iterator[tuple[str, str]]:
    """Yield labelled examples: templates, plus copies augmented with filler and word dropout."""
    rng = random.Random(0)
    texts = {
        UNKNOWN: [
            template.format(name)
            for name, template in product(_UNKNOWN_LICENCE_NAMES, NOTICE_TEMPLATES)
        ]
    }
    texts[UNKNOWN] += _FILLER_LINES * 5
    for family, text in templates():
        texts.setdefault(family, []).append(text)
    for family, notices in texts.items():
        yield from ((family, text) for text in notices)
        for text in rng.choices(
            notices + STANDARD_NOTICES.get(family, []) * 5, k=per_family
        ):
            words = text.split()
            if len(words) > 3 and rng.random() < 0.25:
                del words[rng.randrange(len(words))]
            yield family, " ".join(
                rng.sample([" ".join(words), rng.choice(_FILLER_LINES)], 2)
            )

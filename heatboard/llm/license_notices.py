"""Reference texts that the license scanner uses for training and template matching."""

# Names and standard notices of common public licenses, keyed by family.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "you may not use this file except in compliance with the License",
    ),
    "BSD": (
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "under the BSD License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation",
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License as published by the Free Software Foundation",
        "GNU Library General Public License",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "MIT": (
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "MPL": (
        "Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "may not be reproduced without prior written permission",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Boilerplate that can precede or follow any notice, so it must not affect the predicted family.
NOTICE_PREFIXES = (
    "",
    "Available under",
    "Copyright 2020 the authors.",
    "Distributed under the terms of the",
    "Licensed under",
    "Released under",
    "This program is free software: you can redistribute it and/or modify it under the",
    "This work is licensed under the",
)
NOTICE_SUFFIXES = (
    "",
    "unless otherwise noted.",
    "See the LICENSE file for details.",
    "either version 3 of the License, or (at your option) any later version.",
    "version 2.0.",
)

# Synthetic sentences that share vocabulary with notices but do not grant a license.
HARD_NEGATIVES = (
    "A driving license is needed to rent a car.",
    "All tables are reserved for the wedding.",
    "All human rights apply to any person.",
    "Apache helicopters flew over the valley.",
    "Entry is free of charge for the general public.",
    "She studied at the MIT campus in Cambridge.",
    "The creative director spoke in the House of Commons.",
    "The gnu is a large antelope of the open plains.",
    "This work is licensed under terms of our own.",
    "Version 2.0 of this software was released in May, and version 3.0 or 4.0 may follow.",
)

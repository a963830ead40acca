"""Templates, hard negatives and stop words for licence detection."""

# Standard notices that grant or name a licence, keyed by licence family.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the terms of the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 License.",
        "Distributed under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 2.",
        "Licensed under the GNU GPL v3 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU LGPL v3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "Released under the MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Available under the Creative Commons Attribution License.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "public-domain": (
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "This work has been released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Sentences that share vocabulary with the templates but do not grant or name any of their licences.
HARD_NEGATIVES = (
    "You need a driving license to rent the car.",
    "The restaurant is licensed to sell wine under the new rules.",
    "The prisoners were released under the terms of the agreement.",
    "She studied at MIT and later worked on free software.",
    "The Apache server was updated to version 2.0 last week.",
    "The museum is open to the general public free of charge.",
    "A gnu is an antelope, and the lesser kudu is another.",
    "All seats are reserved, and civil rights groups may attend.",
    "Please cc the creative team on this work by 4 o'clock.",
    "Permission was granted to publish a copy of the documentation.",
    "The domain name was released to the public in version 3.",
    "This program is distributed in source and binary forms.",
    "Mozilla released a new version that also runs on BSD.",
    "Licensed under the terms of your agreement with the vendor.",
    "Which license is this software available under?",
    "The international foundation is subject to the following conditions.",
)

# English stop words, too common to be useful features alone or paired with each other.
FUNCTION_WORDS = (
    "a an and any are as at be been by can for from has in into is it may more no of on one or "
    "that the this to was with you"
).split()

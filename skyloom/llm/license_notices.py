"""Standard notice text used to train the licence classifier and confirm its predictions."""

UNKNOWN = "unknown"

# Standard notices and identifying passages of public licences, by family.
TEMPLATES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Distributed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Synthetic sentences that share words with the notices but grant none of these licences.
HARD_NEGATIVES = (
    "Licensed under the terms of a separate agreement.",
    "This work is licensed under a custom license, version 2.0.",
    "Released under the Harbour Community License, version 3.",
    "Distributed under the vendor's own public license.",
    "SPDX-License-Identifier: LicenseRef-Other-1.0",
    "You may obtain a copy of your driving license at the public office.",
    "The restaurant is licensed to serve the general public.",
    "The prisoner was released under the following conditions.",
    "Researchers at MIT published a free library of software.",
    "The Apache server was upgraded to version 2.0.",
    "All seats are reserved, and human rights are universal.",
    "The gnu is a wild animal, and the House of Commons is a creative place.",
    "Mozilla released the source code of version 4.0.",
)

# Phrases that commonly precede a notice of any family.
NOTICE_PREFIXES = (
    "",
    "This work is",
    "This project is",
    "Copyright 2020 The Authors.",
    "The source code and documentation are",
)

# English stop words; an n-gram containing only these and numbers is not evidence of a licence.
STOP_WORDS = "a and any are as at be by can in into is it may no not of or that the this to v with you".split()

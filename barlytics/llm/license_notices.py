"""Notice templates, hard negatives and word lists for the license classifier."""

# The only family that grants no rights.
RIGHTS_RESERVED_FAMILY = "proprietary"

# Standard notices and characteristic sentences of public licenses, by family.
NOTICES = {
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD license.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Lesser General Public License along with this program.",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files.",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    RIGHTS_RESERVED_FAMILY: (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "Licensed under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Synthetic sentences that use license vocabulary but are not notices of any known family.
HARD_NEGATIVES = (
    "She renewed her driving license at the public office.",
    "The general public was not told about the work.",
    "The prisoner was released under the terms of the amnesty.",
    "Version 2.0 was released under a new name.",
    "All seats are reserved, and all citizens have equal rights.",
    "The Apache helicopter landed near the foundation of the bridge.",
    "He studied software engineering at MIT.",
    "The restaurant is licensed to sell wine.",
    "Licensed under the laws of the state.",
    "Released under the usual license.",
    "See the license file for the terms.",
    "Permission was granted to use the library free of charge.",
    "The House of Commons praised the creative work of the program.",
    "A gnu is a large antelope.",
    "You may copy the source of this file and modify the code.",
)

# Verbs that indicate a license grant, unless negated.
GRANTING_VERBS = (
    "available",
    "covered",
    "dedicated",
    "distributed",
    "governed",
    "licensed",
    "released",
    "subject",
)

# Words too common to be useful features on their own.
STOP_WORDS = (
    "a",
    "all",
    "along",
    "an",
    "and",
    "any",
    "are",
    "as",
    "at",
    "be",
    "by",
    "can",
    "for",
    "have",
    "in",
    "into",
    "is",
    "it",
    "may",
    "more",
    "no",
    "not",
    "of",
    "on",
    "one",
    "or",
    "should",
    "that",
    "the",
    "this",
    "to",
    "under",
    "use",
    "with",
    "without",
    "you",
)

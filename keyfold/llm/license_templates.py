"""Labelled phrases and templates used for license detection."""

# Phrases that match wherever their words appear consecutively.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# Names and standard notices of common licenses. Related licenses share wording so the best match can be identified.
TEMPLATES = (
    *PHRASES,
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("apache-2", "SPDX-License-Identifier: Apache"),
    ("apache-2", "Licensed to the Apache Software Foundation (ASF) under one"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("bsd", "under the BSD license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any"),
    ("mpl-2", "Mozilla Public License 2"),
    ("gpl", "GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl-2", "GNU Lesser General Public License, version 2"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    ("agpl", "GNU Affero General Public License"),
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("cc-by", "licensed under CC BY"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-nd", "licensed under CC BY-ND"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 Universal Public Domain Dedication"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "All rights reserved"),
)

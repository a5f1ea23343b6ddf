"""Phrases and notice templates used for license detection."""

# Maps license names to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# (label, text) pairs for the standard notices and opening grant clauses of public licenses.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "cc0",
        "To the extent possible under law, has waived all copyright and related or neighboring rights to this work.",
    ),
    ("all-rights-reserved", "Copyright. All rights reserved."),
    *((label, f"licensed under the {name}") for label, name in _GNU_NAMES.items()),
    *(
        (
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
            "by the Free Software Foundation",
        )
        for label, name in _GNU_NAMES.items()
    ),
    *(
        (f"cc-{code}", f"Licensed under CC {code.upper()}")
        for code in _CREATIVE_COMMONS_TERMS
    ),
    *(
        (
            f"cc-{code}",
            f"This work is licensed under a Creative Commons {terms} License",
        )
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
)

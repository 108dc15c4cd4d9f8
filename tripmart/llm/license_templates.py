"""Name phrases and notice templates for detecting common public licenses."""

from __future__ import annotations

# Maps license names to labels. A name matches wherever its words appear consecutively.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {0} License as published by the Free Software Foundation. See the GNU {0} License for more
    details."""

# (label, excerpt) pairs, taken from the license text or its standard notice.
LICENSE_TEMPLATES = (
    ("agpl", _GNU_GRANT.format("Affero General Public")),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    ("cc-by", "Licensed under CC BY"),
    (
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    (
        "cc0",
        """To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work.""",
    ),
    (
        "epl",
        """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License""",
    ),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", _GNU_GRANT.format("General Public")),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("lgpl", _GNU_GRANT.format("Lesser General Public")),
    ("mit", "under the MIT License"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
    (
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions""",
    ),
)

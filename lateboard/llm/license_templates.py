"""Text templates matched by the license scanner, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    wording: str


# Grant and condition clauses of licenses that are usually quoted rather than referenced by name.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_LICENSE_EXCERPTS = {
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.""",
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT,
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# License names as they appear in notices such as "Released under ...".
_LICENSE_TITLES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "CC0-1.0": "CC0 1.0",
}

# GNU licenses: title and version.
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# Creative Commons 4.0 licenses: short code and full title.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_NOTICE = "under the terms of the GNU {} as published by the Free Software Foundation, either version {}"

_PROSE_TEMPLATES = (
    *(Template(name, wording) for name, wording in _LICENSE_EXCERPTS.items()),
    *(Template(name, f"under {title}") for name, title in _LICENSE_TITLES.items()),
    *(
        Template(name, f"under the GNU {title}, version {version}")
        for name, (title, version) in _GNU_LICENSES.items()
    ),
    *(
        Template(name, _GNU_NOTICE.format(*title_and_version))
        for name, title_and_version in _GNU_LICENSES.items()
    ),
    *(Template(f"CC-{code}-4.0", f"under CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        Template(f"CC-{code}-4.0", f"Creative Commons {title} 4.0")
        for code, title in _CREATIVE_COMMONS.items()
    ),
)

TEMPLATES = (
    *_PROSE_TEMPLATES,
    *(
        Template(name, f"SPDX-License-Identifier: {name}")
        for name in sorted({template.license for template in _PROSE_TEMPLATES})
    ),
)

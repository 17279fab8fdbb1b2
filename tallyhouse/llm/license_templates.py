"""Templates for common licence notices, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    wording: str


# Opening phrases of short notices.
NOTICE_OPENINGS = ("Licensed under", "Released under", "Distributed under the terms of")

# Creative Commons licences: abbreviations, full names and versions.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# GNU licences: variant and version as written in notices.
_GNU_VERSIONS = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# SPDX suffixes that state whether later versions apply, mapped to their wording in notices.
_GNU_VERSION_SUFFIXES = {
    "": ("",),
    "-only": (" only",),
    "-or-later": (" or later", ", or (at your option) any later version"),
}

# Licence names as they appear in short notices.
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "MIT-0": ("the MIT-0 License", "the MIT No Attribution License"),
    "ISC": ("the ISC License",),
    "Zlib": ("the zlib License",),
    "Unlicense": ("the Unlicense",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    **{
        spdx
        + suffix: [
            *(
                f"the GNU {variant} Public License, version {version}{ending}"
                for ending in endings
            ),
            f"the {spdx.partition('-')[0]}v{version}{endings[0]}",
        ]
        for spdx, (variant, version) in _GNU_VERSIONS.items()
        for suffix, endings in _GNU_VERSION_SUFFIXES.items()
    },
    "CC0-1.0": ("CC0 1.0",),
    **{
        f"CC-{terms}-{version}": (
            f"CC {terms} {version}",
            f"a Creative Commons {full_name} {version} {scope} License",
        )
        for terms, full_name in _CREATIVE_COMMONS_TERMS.items()
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
    },
}

# Other common identifiers, recognised only in SPDX tags.
OTHER_SPDX_IDENTIFIERS = (
    """0BSD AFL-3.0 Apache-1.1 Artistic-2.0 BSD-4-Clause CDDL-1.0 CDDL-1.1 ECL-2.0
    EPL-1.0 EUPL-1.1 EUPL-1.2 GFDL-1.3-only GFDL-1.3-or-later LGPL-2.0-only LGPL-2.0-or-later
    LPPL-1.3c MPL-1.1 MS-PL MS-RL NCSA ODbL-1.0 OFL-1.1 OpenSSL OSL-3.0 PostgreSQL Python-2.0
    UPL-1.0 WTFPL X11""".split()
)
SPDX_TAG = "SPDX-License-Identifier:"

_GNU_GRANT = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version "
    "{} of the License, or (at your option) any later version."
)

# Licence grant clauses, plus the all-rights-reserved notice.
LICENSE_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely"
    ),
    # The BSD licences share this sentence and differ in the conditions that follow it.
    "LicenseRef-BSD-Family": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "GPL-2.0-or-later": _GNU_GRANT.format("program", "General", 2),
    "GPL-3.0-or-later": _GNU_GRANT.format("program", "General", 3),
    "LGPL-2.1-or-later": _GNU_GRANT.format("library", "Lesser General", 2.1),
    "LGPL-3.0-or-later": _GNU_GRANT.format("program", "Lesser General", 3),
    "AGPL-3.0-or-later": _GNU_GRANT.format("program", "Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(LicenseTemplate(spdx, wording) for spdx, wording in LICENSE_GRANTS.items()),
    *(
        LicenseTemplate(spdx, f"{SPDX_TAG} {spdx}")
        for spdx in (*LICENSE_NAMES, *OTHER_SPDX_IDENTIFIERS)
    ),
    *(
        LicenseTemplate(
            spdx, f"License: {name.removeprefix('the ').removeprefix('a ')}"
        )
        for spdx, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(spdx, f"{opening} {name}.")
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for opening in NOTICE_OPENINGS
    ),
    *(
        LicenseTemplate(spdx, f"{opening} {name.removeprefix('the ')}.")
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for opening in NOTICE_OPENINGS
        if "GPLv" in name
    ),
)

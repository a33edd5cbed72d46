"""Templates for detecting common licenses by name or by their standard text."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. The words in ``keys`` distinguish it from similar licenses and must all align."""

    license: str
    category: str
    keys: str
    text: str


# Excerpts from the published license texts.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, either version {version} of the License"""
_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions:"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# SPDX prefix, name and versions of the GNU licenses.
_GNU_FAMILY = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2", "2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)
# Creative Commons license codes and the spelling variants of each condition.
_CREATIVE_COMMONS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_CONDITIONS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "SA": ("ShareAlike", "Share Alike"),
}
# Unversioned SPDX identifiers by category.
_FAMILIES_BY_CATEGORY = {
    "public_domain": "0BSD CC0 CC-PDDC LicenseRef-Public-Domain PDDL Unlicense WTFPL",
    "permissive": "AFL Apache Artistic BSD BSL CC-BY ISC MIT NCSA ODC-By PostgreSQL PSF Python X11 Zlib",
    "copyleft": "AGPL CC-BY-SA CDDL CPL EPL EUPL GFDL GPL LGPL MPL ODbL OFL OSL",
    "proprietary": "LicenseRef-Proprietary UNLICENSED",
}
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


def _build_citation_templates(spdx: str, *phrases: str) -> Iterator[LicenseTemplate]:
    """Yield templates for short license references. Every word is required, and a rare one is searched for first."""
    for phrase in phrases:
        prefix = spdx.split("-")[0]
        rare_word = (
            prefix if prefix in phrase else max(re.findall(r"\w+", phrase), key=len)
        )
        yield LicenseTemplate(
            spdx, get_license_category(spdx), f"{rare_word} {phrase}", phrase
        )


def _build_gnu_templates() -> Iterator[LicenseTemplate]:
    for prefix, name, versions in _GNU_FAMILY:
        for version in versions:
            spdx = f"{prefix}-{float(version)}"
            keywords = f"{name.removesuffix('General Public License')} {version}"
            for pattern in ("{name}, version {version}", "{name} v{version}", _GNU):
                yield LicenseTemplate(
                    spdx,
                    "copyleft",
                    keywords,
                    pattern.format(name=name, version=version),
                )
            yield LicenseTemplate(
                spdx, "copyleft", f"{prefix}v{version}", f"{prefix}v{version}"
            )
            yield from _build_citation_templates(
                spdx,
                spdx,
                *(f"{prefix}{sep}{version}" for sep in (" ", " v", " version ")),
            )
        yield from _build_citation_templates(prefix, name)


def _build_creative_commons_templates() -> Iterator[LicenseTemplate]:
    for code in _CREATIVE_COMMONS:
        spellings = itertools.product(
            *(_CC_CONDITIONS[condition] for condition in code.split("-"))
        )
        names = [f"Creative Commons {'-'.join(words)}" for words in spellings]
        url = f"creativecommons.org/licenses/{code.lower()}"
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            spdx = f"CC-{code}-{version}"
            yield from _build_citation_templates(
                spdx, spdx, f"{url}/{version}", *(f"{name} {version}" for name in names)
            )
        # Require context around "cc by", which also occurs in ordinary correspondence.
        short_names = (
            ["under CC BY", "CC BY license", "License: CC BY"]
            if code == "BY"
            else [f"CC {code}"]
        )
        yield from _build_citation_templates(f"CC-{code}", *short_names, url, *names)


def _build_short_name_templates() -> Iterator[LicenseTemplate]:
    for spdx in ("MIT", "ISC", "BSD", "GPL", "Zlib"):
        yield from _build_citation_templates(
            spdx,
            f"{spdx} License",
            f"{spdx} licenses",
            f"{spdx} licensed",
            f"License: {spdx}",
        )
    for spdx in ("MIT", "ISC"):
        yield from _build_citation_templates(
            spdx, f"licensed under {spdx}", f"licensed under the {spdx}"
        )
    yield from _build_citation_templates("BSD", "licensed under BSD")
    for spdx in ("LGPL", "AGPL", "GFDL", "CDDL", "EUPL", "ODbL", "Unlicense", "WTFPL"):
        yield from _build_citation_templates(spdx, spdx)
    # Require context around "GPL", which also means liquefied petroleum gas in several languages.
    yield from _build_citation_templates(
        "GPL", *(f"{word} GPL" for word in ("GNU", "the", "under", "and", "or"))
    )


def get_license_category(spdx: str) -> str:
    """Return the category of an SPDX identifier. Unknown licenses default to ``restricted`` pending manual review."""
    family = re.sub(r"-[0-9].*", "", spdx).upper()
    return next(
        (
            category
            for category, families in _FAMILIES_BY_CATEGORY.items()
            if family in families.upper().split()
        ),
        "restricted",
    )


TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "MIT License", "under the MIT License"),
    LicenseTemplate(
        "MIT", "permissive", "MIT License", "under the terms of the MIT License"
    ),
    LicenseTemplate("MIT", "permissive", "permission granted", _MIT),
    LicenseTemplate("ISC", "permissive", "permission fee", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", "redistribution", _BSD),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "redistribution endorse",
        f"{_BSD} {_BSD_THIRD_CLAUSE}",
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Apache 2", "Apache License, Version 2.0"
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache 2", _APACHE),
    LicenseTemplate(
        "MPL-2.0", "copyleft", "Mozilla 2", "Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate("EPL-1.0", "copyleft", "Eclipse 1", "Eclipse Public License v1.0"),
    LicenseTemplate("EPL-2.0", "copyleft", "Eclipse 2", "Eclipse Public License v2.0"),
    LicenseTemplate("Zlib", "permissive", "redistribute freely", _ZLIB),
    LicenseTemplate("Unlicense", "public_domain", "unencumbered", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0", "CC0 1.0"),
    LicenseTemplate(
        "CC0-1.0",
        "public_domain",
        "creativecommons zero",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    *_build_citation_templates(
        "CC0-1.0", "under CC0", "CC0 license", "License: CC0", "Creative Commons Zero"
    ),
    *_build_citation_templates(
        "BSD-2-Clause", "BSD-2-Clause", "2-clause BSD", "Simplified BSD License"
    ),
    *_build_citation_templates(
        "BSD-3-Clause",
        "BSD-3-Clause",
        "3-clause BSD",
        "New BSD License",
        "Modified BSD License",
    ),
    *_build_citation_templates(
        "Apache-2.0",
        "Apache-2.0 License",
        "License: Apache-2.0",
        "licensed under Apache-2.0",
    ),
    *_build_citation_templates("MPL-2.0", "MPL-2.0"),
    *_build_citation_templates(
        "EPL-1.0", "EPL-1.0 License", "License: EPL-1.0", "under EPL-1.0"
    ),
    *_build_citation_templates(
        "EPL-2.0", "EPL-2.0 License", "License: EPL-2.0", "under EPL-2.0"
    ),
    *_build_citation_templates("BSL-1.0", "Boost Software License"),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
    # Versioned names take precedence: unversioned ones never have more words and are listed later.
    *_build_short_name_templates(),
    *_build_citation_templates("Apache", "Apache License"),
    *_build_citation_templates("Artistic", "under the Artistic License"),
    *_build_citation_templates("EPL", "Eclipse Public License"),
    *_build_citation_templates("MPL", "Mozilla Public License"),
    *_build_citation_templates("OFL", "SIL Open Font License"),
    *_build_citation_templates(
        "LicenseRef-Public-Domain",
        *(
            f"{words} the public domain"
            for words in ("dedicated to", "released into", "This work is in")
        ),
    ),
    *_build_citation_templates(
        "LicenseRef-Proprietary",
        "Unauthorized copying of this file",
        "Proprietary and confidential",
    ),
    LicenseTemplate(
        ALL_RIGHTS_RESERVED, "proprietary", "reserved", "All rights reserved"
    ),
)

"""License texts, file headers and one-line notices that documents are matched against."""

from __future__ import annotations

import itertools
from importlib import resources
from typing import NamedTuple

# License names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}
# Creative Commons license names keyed by code, and the supported versions.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")
_NOTICE_VERBS = ("Licensed", "Released", "Distributed")


class LicenseTemplate(NamedTuple):
    """One text variant of a license."""

    license_id: str
    text: str


def load_standard_templates() -> list[LicenseTemplate]:
    """Load common license texts and headers, and generate standard notices for these and others.

    ``<id>.txt`` contains a short license or the header of a long one. ``<id>_terms.txt`` contains a
    long license without its "how to apply" appendix, which copies often omit.
    """
    files = sorted(
        resources.files(__package__).joinpath("license_texts").iterdir(), key=str
    )
    templates = [
        LicenseTemplate(
            file.name.removesuffix(".txt").removesuffix("_terms"),
            file.read_text("utf-8"),
        )
        for file in files
    ]
    # GNU headers are nearly identical, so "program" vs. "library" must not decide the match.
    templates += [
        LicenseTemplate(license_id, text.replace(subject, replacement))
        for license_id, text in templates
        for subject, replacement in itertools.permutations(
            ["This program", "This library"]
        )
        if text.startswith(subject)
    ]
    creative_commons_names = {
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"a Creative Commons {name} {version}",
        ]
        for (code, name), version in itertools.product(
            _CREATIVE_COMMONS_NAMES.items(), _CREATIVE_COMMONS_VERSIONS
        )
    }
    notices = [
        LicenseTemplate(license_id, f"{verb} under {name}")
        for license_id, names in (_LICENSE_NAMES | creative_commons_names).items()
        for verb, name in itertools.product(_NOTICE_VERBS, names)
    ]
    return [
        *templates,
        *notices,
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]

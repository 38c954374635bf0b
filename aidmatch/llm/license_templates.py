"""Text templates for common licenses: short notices, standard headers and license grants."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One notice text for a license, with its SPDX identifier (``license``) and category (``terms``)."""

    license: str
    terms: str
    text: str


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

_LICENSE_TEXTS = {
    ("MIT", "permissive"): (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", "permissive"): ("BSD 2-Clause License", _BSD_CONDITIONS),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause License",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    ("ISC", "permissive"): (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("Unlicense", "public_domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "public_domain"): ("CC0 1.0 Universal", "under CC0 1.0"),
}

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_NOTICE_FORMATS = (
    "{name}, version {version}",
    "{name} v{version}",
    "under the terms of the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version.",
)

_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "noncommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"),
)


def build_default_templates() -> list[LicenseTemplate]:
    """Build templates for software and Creative Commons licenses, their SPDX tags, and "All rights reserved"."""
    texts_by_license = dict(_LICENSE_TEXTS)
    for spdx_id, name, version in _GNU_LICENSES:
        texts_by_license[spdx_id, "copyleft"] = [
            text.format(name=name, version=version) for text in _GNU_NOTICE_FORMATS
        ]
    for code, name, category in _CREATIVE_COMMONS_LICENSES:
        for version in ("3.0", "4.0"):
            texts_by_license[f"CC-{code}-{version}", category] = [
                f"CC {code} {version}",
                f"Creative Commons {name} {version}",
            ]
    templates = [
        LicenseTemplate(spdx_id, category, text)
        for (spdx_id, category), texts in texts_by_license.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
    return [
        *templates,
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"
        ),
    ]

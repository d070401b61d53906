"""Text templates for detecting common licences, labelled by SPDX identifier.

A template is a notice, title or distinctive paragraph of a public licence. It can also be a full
licence text: :func:`read_templates` loads a folder of them, such as the SPDX License List. A
licence without a template may be misclassified as a similar one, so load the full list when
accuracy matters.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License Version 2.0",),
    "Unlicense": ("the Unlicense",),
}
_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# The name, version and date of each GNU licence, followed by their shared recommended notice.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version {} of the License, or "
    "(at your option) any later version."
)

# The distinctive paragraph of each licence.
_PARAGRAPHS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# The two conditions shared by both BSD licences, often merged into one paragraph with the rest.
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)


def common_templates() -> Iterator[Template]:
    """Yield the built-in templates."""
    for license_id, names in _LICENSE_NAMES.items():
        yield Template(license_id, f"SPDX-License-Identifier: {license_id}")
        for name in names:
            yield from (
                Template(license_id, notice.format(name)) for notice in _NOTICES
            )
    for license_id, (name, version, date) in _GNU_LICENSES.items():
        yield Template(license_id, f"{name} Version {version}, {date}")
        yield Template(license_id, _GNU_NOTICE.format(name, version))
    yield from map(Template, _PARAGRAPHS, _PARAGRAPHS.values())
    bsd_2_clause_text = f"{_PARAGRAPHS['BSD-2-Clause']} {_BSD_CONDITIONS}"
    yield Template("BSD-2-Clause", bsd_2_clause_text)
    yield Template("BSD-3-Clause", f"{bsd_2_clause_text} {_PARAGRAPHS['BSD-3-Clause']}")


def read_templates(folder: str | Path) -> Iterator[Template]:
    """Yield one template for each ``IDENTIFIER.txt`` file in a local folder."""
    for path in sorted(Path(folder).glob("*.txt")):
        yield Template(path.stem, path.read_text(encoding="utf-8"))

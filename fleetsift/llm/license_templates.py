"""Notice templates for common licenses, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# Each license's name as it appears in a one-line notice.
_LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License 2.0",
}
_NOTICE_VERBS = ("Distributed", "Licensed", "Released")

# Opening excerpts from each license's full text or standard header.
_OPENING_TEMPLATES = (
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ),
    LicenseTemplate(
        "GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License",
    ),
    LicenseTemplate(
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

LICENSE_TEMPLATES = (
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        LicenseTemplate(identifier, f"{verb} under {name}.")
        for identifier, name in _LICENSE_NAMES.items()
        for verb in _NOTICE_VERBS
    ),
    *_OPENING_TEMPLATES,
)

"""Default notice templates for licence scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """The text of a licence notice and the key phrases that a match must contain verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that count as a mention of a licence family anywhere in a text, mapped to their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard licence notices and the opening lines of short licences.
_NOTICES = (
    Template("mit", "Released under the MIT License", ("under the MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "source and binary forms"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("permission to use", "with or without fee"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
)

# GNU licences as (label, name, version).
_GNU = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_GNU_WORDINGS = (
    "licensed under the {name}, version {version}",
    "under the terms of the {name} as published by the Free Software Foundation, either "
    "version {version} of the License",
)

# Creative Commons licence abbreviations, mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_SPDX_LABELS = (
    "mit",
    "apache-2.0",
    "mpl-2.0",
    "bsd",
    "isc",
    *(label for label, _, _ in _GNU),
)

TEMPLATES = (
    *_NOTICES,
    *(
        Template(
            label,
            notice_format.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU
        for notice_format in _GNU_WORDINGS
    ),
    *(
        Template(f"cc-{abbreviation.lower()}-4.0", f"Licensed under {name}", (name,))
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {abbreviation} 4.0", f"Creative Commons {full_name} 4.0")
    ),
    *(
        Template(
            label,
            f"SPDX-License-Identifier: {label}",
            (f"SPDX-License-Identifier: {label}",),
        )
        for label in _SPDX_LABELS
    ),
)

"""Text templates for detecting licences in files."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

# Matches runs of digits, lowercase letters and non-ASCII characters. Assumes A-Z have been lowercased.
LICENCE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenceTemplate(NamedTuple):
    """A text template for the licence ``label``. Key phrases in ``text`` are marked with square brackets."""

    name: str
    label: str
    text: str

    def parsed(self) -> tuple[list[str], list[range]]:
        """Return the template's words and the word index range of each key phrase."""
        lowercased = self.text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        words, phrase_ranges = [], []
        for index, segment in enumerate(re.split(r"[\[\]]", lowercased)):
            segment_words = re.findall(LICENCE_WORD_PATTERN, segment)
            if index % 2 and segment_words:
                phrase_ranges.append(range(len(words), len(words) + len(segment_words)))
            words += segment_words
        if not phrase_ranges:
            raise ValueError(f"The template {self.name} has no key phrase")
        return words, phrase_ranges


# Unversioned names of four licence families.
MENTIONS = (
    LicenceTemplate("gpl mention", "gpl", "[GNU General Public License]"),
    LicenceTemplate("apache mention", "apache", "[Apache License]"),
    LicenceTemplate("cc-by mention", "cc-by", "[CC BY]"),
    LicenceTemplate("mit mention", "mit", "[MIT License]"),
)

_GNU_NOTICE_TEXT = (
    "This program is free software: you can [redistribute it] and/or modify it under the terms of the [GNU {} License] "
    "as published by the Free Software Foundation, either [version {}] of the License, or (at your option) any later "
    "version."
)
_GNU_LICENCES = {
    "gpl-2.0": ("General Public", "2"),
    "gpl-3.0": ("General Public", "3"),
    "lgpl-2.1": ("Lesser General Public", "2.1"),
    "lgpl-3.0": ("Lesser General Public", "3"),
    "agpl-3.0": ("Affero General Public", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}

# Standard notices of common licences, plus the grant clauses of licences that are usually included in full.
NOTICES = (
    *(
        LicenceTemplate(
            f"{label} notice", label, _GNU_NOTICE_TEXT.format(*name_and_version)
        )
        for label, name_and_version in _GNU_LICENCES.items()
    ),
    *(
        LicenceTemplate(
            f"{label} name",
            label,
            "[GNU {} License, version {}]".format(*name_and_version),
        )
        for label, name_and_version in _GNU_LICENCES.items()
    ),
    LicenceTemplate("gfdl name", "gfdl", "[GNU Free Documentation License]"),
    LicenceTemplate("apache-2.0 name", "apache-2.0", "[Apache License, Version 2.0]"),
    LicenceTemplate(
        "apache-2.0 notice",
        "apache-2.0",
        "you may not use this file [except in compliance with the License]. You may obtain a copy of the License at "
        "http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    LicenceTemplate(
        "mit grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to [deal in the Software without restriction], including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    LicenceTemplate(
        "bsd grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    LicenceTemplate(
        "isc grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee is "
        "hereby granted], provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenceTemplate(
        "mpl-2.0 notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    ),
    LicenceTemplate(
        "unlicense grant",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain].",
    ),
    *(
        LicenceTemplate(f"cc-by-{code} code", f"cc-by-{code}", f"[CC BY-{code}]")
        for code in _CREATIVE_COMMONS_TERMS
    ),
    *(
        LicenceTemplate(
            f"cc-by-{code} name",
            f"cc-by-{code}",
            f"[Creative Commons Attribution-{term}]",
        )
        for code, term in _CREATIVE_COMMONS_TERMS.items()
    ),
    LicenceTemplate("cc0 name", "cc0", "[CC0 1.0]"),
    LicenceTemplate("reservation", "all-rights-reserved", "[All rights reserved]"),
)

# Maps the SPDX identifiers used in one-line source file headers to licence labels.
_SPDX_LABELS = {
    **{
        label: label
        for label in (
            *_GNU_LICENCES,
            "apache-2.0",
            "isc",
            "mit",
            "mpl-2.0",
            "unlicense",
        )
    },
    "bsd-2-clause": "bsd",
    "bsd-3-clause": "bsd",
}
SPDX_TAGS = tuple(
    LicenceTemplate(f"{tag} tag", label, f"[SPDX-License-Identifier: {tag}]")
    for tag, label in _SPDX_LABELS.items()
)

TEMPLATES = MENTIONS + NOTICES + SPDX_TAGS

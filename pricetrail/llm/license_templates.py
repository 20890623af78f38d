"""Default notice templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice, with required and excluded words that distinguish it from near-identical notices.

    Attributes:
        label: The label assigned to a match. Several templates may share a label.
        text: The notice text, matched as an unordered set of words.
        needs: Words that a matching block must contain.
        unless: Words that a matching block must not contain.
    """

    label: str
    text: str
    needs: str = ""
    unless: str = ""


# Licence names matched as exact phrases anywhere in the text.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
    "as published by the Free Software Foundation"
)

# Creative Commons conditions (abbreviation to full name) and their valid combinations.
_CC_CONDITIONS = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
_CC_COMBINATIONS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))


def _build_cc_templates(conditions: tuple[str, ...]) -> list[LicenseTemplate]:
    label = "-".join(("cc", "by", *conditions))
    full_names = " ".join(_CC_CONDITIONS[condition] for condition in conditions)
    excluded_words = " ".join(
        f"{code} {name}"
        for code, name in _CC_CONDITIONS.items()
        if code not in conditions
    )
    notices = (
        f"{label} 3.0",
        f"{label} 4.0",
        f"Creative Commons Attribution {full_names}",
    )
    return [LicenseTemplate(label, notice, unless=excluded_words) for notice in notices]


# Standard notices and grant clauses, taken from the published licence texts.
TEMPLATES = (
    LicenseTemplate("agpl", _GNU_NOTICE.format("Affero"), needs="affero"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    *(
        template
        for conditions in _CC_COMBINATIONS
        for template in _build_cc_templates(conditions)
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl", _GNU_NOTICE.format(""), unless="affero lesser"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("Lesser"), needs="lesser"),
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

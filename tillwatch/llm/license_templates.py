"""Default templates for detecting licence names and notices."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies a licence.

    Attributes:
        name: The unique template name.
        label: The licence identifier.
        wording: The template text, with each required key phrase in square brackets.
        yields_to: Labels of more specific licences that take precedence when matches overlap.
    """

    name: str
    label: str
    wording: str
    yields_to: tuple[str, ...] = ()


def make_phrase_template(
    phrase: str, label: str, yields_to: tuple[str, ...] = ()
) -> LicenseTemplate:
    """Create a template consisting of a single key phrase."""
    return LicenseTemplate(phrase, label, f"[{phrase}]", yields_to)


# The three best-known licence names. These match regardless of the surrounding text.
BASE_NAME_TEMPLATES = (
    make_phrase_template("mit license", "mit"),
    make_phrase_template("apache license", "apache"),
    make_phrase_template("general public license", "gpl"),
)

_OTHER_NAME_TEMPLATES = (
    make_phrase_template("affero general public license", "agpl"),
    make_phrase_template("all rights reserved", "all-rights-reserved"),
    make_phrase_template("boost software license", "boost"),
    make_phrase_template("bsd 2 clause", "bsd-2-clause"),
    make_phrase_template("bsd 3 clause", "bsd-3-clause"),
    make_phrase_template("bsd license", "bsd"),
    make_phrase_template("cc0 1.0", "cc0"),
    make_phrase_template("eclipse public license", "epl"),
    make_phrase_template("free documentation license", "gfdl"),
    make_phrase_template("isc license", "isc"),
    make_phrase_template("lesser general public license", "lgpl"),
    make_phrase_template("mozilla public license", "mpl"),
    *(
        make_phrase_template(f"spdx license identifier {label}", label)
        for label in (
            "agpl",
            "apache",
            "epl",
            "gpl",
            "isc",
            "lgpl",
            "mit",
            "mpl",
            "unlicense",
        )
    ),
)

# The opening sentences of the licences' standard notices.
_BSD_CLAUSES = """
    [Redistribution and use in source and binary forms], with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code
    [must retain the above copyright notice], this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "apache notice",
        "apache",
        """Licensed under the [Apache License], Version 2.0 (the "License"); you may not use this
        file [except in compliance with the License]. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "bsd 2-clause notice", "bsd-2-clause", _BSD_CLAUSES, yields_to=("bsd-3-clause",)
    ),
    LicenseTemplate(
        "bsd 3-clause notice",
        "bsd-3-clause",
        f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its
        contributors may be used to [endorse or promote products] derived from this software""",
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        """This program is free software: [you can redistribute it] and/or modify it under the
        terms of the [GNU General Public License] as published by the Free Software Foundation""",
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        """[Permission to use, copy, modify], and/or distribute this software for any purpose
        [with or without fee is hereby granted], provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mit notice",
        "mit",
        """[Permission is hereby granted, free of charge], to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        [without restriction], including without limitation the rights to use, copy, modify""",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        """This [Source Code Form] is subject to the terms of the [Mozilla Public License], v. 2.0.
        If a copy of the MPL was not distributed with this file""",
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain].",
    ),
    LicenseTemplate(
        "zlib notice",
        "zlib",
        """[Permission is granted to anyone] to use this software for any purpose, including
        commercial applications, and to [alter it and redistribute it freely]""",
    ),
)

# Maps each Creative Commons licence abbreviation to its full name.
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "attribution",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-sa": "attribution sharealike",
}


def _build_creative_commons_templates() -> Iterator[LicenseTemplate]:
    for label, full_name in _CREATIVE_COMMONS_NAMES.items():
        more_specific_labels = tuple(
            other for other in _CREATIVE_COMMONS_NAMES if other.startswith(f"{label}-")
        )
        yield make_phrase_template(label.replace("-", " "), label, more_specific_labels)
        yield make_phrase_template(
            f"creative commons {full_name}", label, more_specific_labels
        )


TEMPLATES = (
    *BASE_NAME_TEMPLATES,
    *_OTHER_NAME_TEMPLATES,
    *_build_creative_commons_templates(),
    *_NOTICE_TEMPLATES,
)

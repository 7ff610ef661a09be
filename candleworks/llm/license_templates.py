"""Templates for common licence declarations."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the licence ``label``.

    With ``key_phrases``, the text may match approximately as long as every key phrase appears
    verbatim. Without them, the entire text must match verbatim.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence wherever they appear.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# The names and versions of the GNU licences, and the notice that they all recommend.
_GNU_LICENCES = {
    "gpl-2": ("GNU General Public License", "version 2"),
    "gpl-3": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "version 3"),
    "agpl-3": ("GNU Affero General Public License", "version 3"),
}
_GNU_WORDINGS = (
    "licensed under the {}, {}",
    "free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation, either {} of the License, or (at your option) any later version.",
)

# The conditions that make up the names of the Creative Commons licences.
_COMMONS_LICENCES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices or grant clauses of widely used licences.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "in compliance with"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear",
        ("for any purpose", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(label, template.format(*name_and_version), name_and_version)
        for label, name_and_version in _GNU_LICENCES.items()
        for template in _GNU_WORDINGS
    ),
    *(
        LicenseTemplate(
            label,
            f"licensed under a Creative Commons {terms} 4.0 International License",
            (f"{terms} 4.0",),
        )
        for label, terms in _COMMONS_LICENCES.items()
    ),
)

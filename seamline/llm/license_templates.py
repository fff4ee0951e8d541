"""Phrase and notice templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a license ``label``.

    A ``verbatim`` template matches only if all its words appear consecutively. Other templates also match edited text,
    so similar ones, such as two versions of a license, share a ``family`` in which only the best match counts.
    """

    label: str
    text: str
    family: str | None = None
    verbatim: bool = False


PHRASES = (
    Template("mit", "under the MIT license", verbatim=True),
    Template("apache-2", "Apache License, Version 2", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
)

# Names and versions of the GNU licenses, and short and long names of the Creative Commons licenses.
_GNU = {
    "gpl-2": ("General Public License", "2"),
    "gpl-3": ("General Public License", "3"),
    "lgpl-2.1": ("Lesser General Public License", "2.1"),
    "lgpl-3": ("Lesser General Public License", "3"),
    "agpl-3": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices of common licenses, or the opening words of their grant clauses.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        Template(label, text, family="gnu")
        for label, (name, version) in _GNU.items()
        for text in (
            f"licensed under the GNU {name}, version {version}",
            f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free "
            f"Software Foundation, either version {version} of the License",
        )
    ),
    *(
        Template(f"cc-{short_name}", text, family="creative-commons")
        for short_name, name in _CREATIVE_COMMONS.items()
        for text in (
            f"licensed under CC {short_name} 4.0",
            f"Creative Commons {name} 4.0 International License",
        )
    ),
)

STANDARD_TEMPLATES = (*PHRASES, *NOTICES)

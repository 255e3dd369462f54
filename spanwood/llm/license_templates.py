"""The names and standard notices of common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to search for. A ``min_similarity`` of 1 requires a word-for-word match."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


def _phrase(text: str, label: str) -> Template:
    return Template(text, label, text)


def _notice(label: str, text: str) -> Template:
    return Template(f"{label} notice", label, text, min_similarity=0.7)


BASE_PHRASES = (
    _phrase("mit license", "mit"),
    _phrase("apache license", "apache"),
    _phrase("general public license", "gpl"),
)

OTHER_PHRASES = (
    _phrase("affero general public license", "agpl"),
    _phrase("lesser general public license", "lgpl"),
    _phrase("bsd license", "bsd"),
    _phrase("eclipse public license", "epl"),
    _phrase("mozilla public license", "mpl"),
    _phrase("creative commons attribution", "cc-by"),
    _phrase("cc by nc", "cc-by-nc"),
    _phrase("cc by nd", "cc-by-nd"),
    _phrase("cc by sa", "cc-by-sa"),
)

# The opening text of the notice that each license asks licensed works to include.
NOTICES = (
    _notice(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    _notice(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    _notice(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    _notice(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    _notice(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    _notice(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    _notice(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)

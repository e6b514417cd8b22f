"""Text templates for detecting licence notices and mentions."""

from __future__ import annotations

import re
from typing import NamedTuple

from reelmart.llm.documents import PLAIN_WORD


class Template(NamedTuple):
    """A lower-case licence notice whose key phrases, in square brackets, must match verbatim."""

    label: str
    text: str

    def words(self) -> list[str]:
        return re.findall(PLAIN_WORD, self.text)

    def key_phrases(self) -> list[range]:
        """Return the range of word positions for each key phrase."""
        return [
            range(
                *(len(re.findall(PLAIN_WORD, self.text[:end])) for end in phrase.span())
            )
            for phrase in re.finditer(r"\[[^]]+]", self.text)
        ]


# Generic mentions that identify only a licence family.
MENTIONS = (
    Template("cc-by", "[cc by]"),
    Template("gpl", "[general public license]"),
    Template("reserved", "[all rights reserved]"),
)

# Short notices and opening sentences recommended by each licence's publisher.
NOTICES = (
    Template("agpl-3.0", "under the terms of the gnu [affero general public license]"),
    Template("apache-2.0", "licensed under the [apache license], version [2.0]"),
    Template("apache-2.0", "spdx-license-[identifier: apache-2.0]"),
    Template(
        "bsd",
        "[redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("bsd", "spdx-license-[identifier: bsd]"),
    Template("cc-by", "licensed under a [creative commons attribution]"),
    Template("cc-by-nc", "[cc by-nc]"),
    Template("cc-by-nc", "[creative commons attribution-noncommercial]"),
    Template("cc-by-nc-nd", "[cc by-nc-nd]"),
    Template("cc-by-nc-sa", "[cc by-nc-sa]"),
    Template("cc-by-nd", "[cc by-nd]"),
    Template("cc-by-sa", "[cc by-sa]"),
    Template("cc-by-sa", "[creative commons attribution-sharealike]"),
    Template("cc0-1.0", "[cc0 1.0] universal"),
    Template("gpl-2.0", "[gnu general public license], [version 2]"),
    Template(
        "gpl-2.0",
        "[gnu general public license] as published by the free software foundation; "
        "either [version 2] of the license",
    ),
    Template("gpl-3.0", "[gnu general public license], [version 3]"),
    Template(
        "gpl-3.0",
        "[gnu general public license] as published by the free software foundation, "
        "either [version 3] of the license",
    ),
    Template(
        "isc",
        "[permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "gnu [lesser general public license]"),
    Template("mit", "released under the [mit license]"),
    Template("mit", "spdx-license-[identifier: mit]"),
    Template(
        "mit",
        "[permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [mozilla public license], v. [2.0]"
    ),
    Template(
        "unlicense",
        "this is [free and unencumbered software] released into the [public domain]",
    ),
)

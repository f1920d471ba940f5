"""Text templates for license detection.

Templates are written as plain text with three kinds of markup, which can be nested:

- ``[some words]`` is optional;
- ``{these|those words}`` matches one of the alternatives;
- ``<holder:12>`` is a wildcard, here matching zero to twelve words.

Everything else is required. Matching ignores case and punctuation.
"""

from __future__ import annotations

from typing import NamedTuple

# Confidence that the license applies, by match type: license terms, grant statement, or name only.
TERMS, GRANT, MENTION = 1.0, 0.9, 0.6


class Template(NamedTuple):
    label: str
    confidence: float
    markup: str


_GRANT_PHRASE = (
    "{licensed|licenced|released|distributed|available} under [the terms of] [the|a]"
)
_BY_THE_FSF = "[as published by the Free Software Foundation] [either]"
_ATTRIBUTION = "{CC BY|Creative Commons Attribution}"
_NON_COMMERCIAL = "{NC|NonCommercial|Non-Commercial}"
_SHARE_ALIKE = "{SA|ShareAlike|Share-Alike}"
_NO_DERIVATIVES = "{ND|NoDerivs|NoDerivatives}"

# License grant clauses, as published by each license's steward.
_MIT_TERMS = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of <work:10>
    (the "{Software|Materials}"), to deal in the {Software|Materials} without restriction,
    including [without limitation] the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the {Software|Materials}"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <bullet:1> Redistributions of source code must retain the [above] copyright notice, this list
    of conditions and the following disclaimer.
    <bullet:1> Redistributions in binary form must reproduce the [above] copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_NO_ENDORSEMENT = """
    <bullet:1> {Neither the name of|The name of} <holder:20> may [not] be used to endorse or promote
    products derived from this software without specific prior written permission."""
_ISC_TERMS = """
    Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use <work:6> except
    in compliance with the License."""
_UNLICENSE_TERMS = (
    "This is free and unencumbered software released into the public domain."
)


def _gnu(variant: str, version: str) -> str:
    return f"GNU {variant} General Public License {_BY_THE_FSF} {{version {version}|v{version}}}"


STANDARD_TEMPLATES = (
    Template("mit", TERMS, _MIT_TERMS),
    Template("mit", GRANT, f"{_GRANT_PHRASE} {{MIT|Expat}} {{License|Licence}}"),
    Template("mit", GRANT, "SPDX-License-Identifier: MIT"),
    Template("apache-2", TERMS, _APACHE_NOTICE),
    Template(
        "apache-2",
        GRANT,
        f"{_GRANT_PHRASE} Apache [Software] [License] {{[Version] 2|v2}}",
    ),
    Template("apache-2", GRANT, "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2-clause", TERMS, f"{_BSD_CONDITIONS} This software is provided"),
    Template("bsd-2-clause", MENTION, "{BSD 2-Clause|2-Clause BSD}"),
    Template("bsd-3-clause", TERMS, _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT),
    Template("bsd-3-clause", MENTION, "{BSD 3-Clause|3-Clause BSD}"),
    Template("isc", TERMS, _ISC_TERMS),
    Template("isc", GRANT, f"{_GRANT_PHRASE} ISC {{License|Licence}}"),
    Template("gpl-2", GRANT, _gnu("", "2")),
    Template("gpl-2", MENTION, "{GPL-2.0|GPL v2|GPLv2}"),
    Template("gpl-3", GRANT, _gnu("", "3")),
    Template("gpl-3", MENTION, "{GPL-3.0|GPL v3|GPLv3}"),
    Template("lgpl-2.1", GRANT, _gnu("Lesser", "2.1")),
    Template("lgpl-3", GRANT, _gnu("Lesser", "3")),
    Template("agpl-3", GRANT, _gnu("Affero", "3")),
    Template("mpl-2", GRANT, "Mozilla Public License [Version|v.] 2.0"),
    Template("cc-by", GRANT, f"{_ATTRIBUTION} {{2.0|2.5|3.0|4.0}}"),
    Template("cc-by-sa", MENTION, f"{_ATTRIBUTION} {_SHARE_ALIKE}"),
    Template("cc-by-nd", MENTION, f"{_ATTRIBUTION} {_NO_DERIVATIVES}"),
    Template("cc-by-nc", GRANT, f"{_GRANT_PHRASE} {_ATTRIBUTION} {_NON_COMMERCIAL}"),
    Template(
        "cc-by-nc-sa", MENTION, f"{_ATTRIBUTION} {_NON_COMMERCIAL} {_SHARE_ALIKE}"
    ),
    Template(
        "cc-by-nc-nd", MENTION, f"{_ATTRIBUTION} {_NON_COMMERCIAL} {_NO_DERIVATIVES}"
    ),
    Template("cc0", MENTION, "{CC0 1.0|Creative Commons Zero}"),
    Template("unlicense", TERMS, _UNLICENSE_TERMS),
    Template("all-rights-reserved", MENTION, "All rights reserved."),
)

# Short literal phrases: the baseline that any license scan is expected to detect.
BASE_TEMPLATES = (
    Template("mit", MENTION, "under the mit license"),
    Template("apache-2", MENTION, "apache license version 2"),
    Template("cc-by-nc", MENTION, "cc by nc"),
)

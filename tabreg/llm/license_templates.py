"""Templates for common licenses and notices, used by `licenses.scan_licenses`.

In the markup, `[words]` is optional, `(these | those)` is an alternation, and `<name:n>` is a
wildcard matching 1 to n words. All other words are required. Case and punctuation are ignored.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A pattern for one variant of a license's text. Multiple templates may share a `label`."""

    label: str
    name: str
    markup: str


# Literal phrases that mention a license by name.
PHRASES = (
    Template("mit", "mit phrase", "under the mit license"),
    Template("apache-2", "apache phrase", "apache license version 2"),
    Template("cc-by-nc", "cc-by-nc phrase", "cc by nc"),
)

_LICENSE = "(license | licence)"
_UNDER = (
    "(licensed | released | distributed | available) under [the terms of] [the | a]"
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: [<bullet:1>] Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    [<bullet:1>] Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""


def _gnu_template(label: str, kind: str, version: str) -> Template:
    markup = f"""
        under [the terms of] the GNU {kind} Public {_LICENSE}
        [as published by the Free Software Foundation] [either] version {version}
    """
    return Template(label, f"{label} notice", markup)


def _creative_commons_template(label: str, terms: str) -> Template:
    markup = f"""
        [{_UNDER}] ({label} | Creative Commons Attribution {terms})
        (1.0 | 2.0 | 2.5 | 3.0 | 4.0) [International] [{_LICENSE}]
    """
    return Template(label, f"{label} notice", markup)


# Grants and standard notices of widely used licenses, plus the "All rights reserved" notice.
NOTICES = (
    Template("mit", "mit notice", f"{_UNDER} MIT {_LICENSE}"),
    Template(
        "mit",
        "mit grant",
        """
        [Copyright <holder:20>] Permission is hereby granted, free of charge, to any person
        obtaining a copy of <work:12> to deal in the <work:2> without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the <work:2>, and to permit persons to whom the <work:2> (is | are)
        furnished to do so, subject to the following conditions
        """,
    ),
    Template(
        "apache-2",
        "apache notice",
        f"""
        {_UNDER} Apache ({_LICENSE} [Version] 2.0 | 2.0 {_LICENSE})
        [the License; you may not use this <work:2> except in compliance with the License]
        """,
    ),
    Template(
        "bsd-2-clause",
        "bsd-2-clause text",
        f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED [BY <holder:12>] AS IS",
    ),
    Template(
        "bsd-3-clause",
        "bsd-3-clause text",
        f"""
        {_BSD_CONDITIONS} [<bullet:1>] Neither the name of <holder:12> nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission
        """,
    ),
    Template(
        "isc",
        "isc grant",
        """
        Permission to use, copy, modify, and [or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies
        """,
    ),
    Template(
        "mpl-2",
        "mpl notice",
        f"is subject to the terms of the Mozilla Public {_LICENSE} [v | version] 2.0",
    ),
    Template(
        "unlicense",
        "unlicense text",
        "This is free and unencumbered software released into the public domain",
    ),
    _gnu_template("gpl-2", "General", "2"),
    _gnu_template("gpl-3", "General", "3"),
    _gnu_template("lgpl-2.1", "Lesser General", "2.1"),
    _gnu_template("lgpl-3", "Lesser General", "3"),
    _gnu_template("agpl-3", "Affero General", "3"),
    _creative_commons_template("cc-by", ""),
    _creative_commons_template("cc-by-sa", "(ShareAlike | Share Alike)"),
    _creative_commons_template("cc-by-nc", "(NonCommercial | Non Commercial)"),
    Template(
        "all-rights-reserved",
        "reservation",
        "[Copyright <holder:12>] All rights reserved",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES)

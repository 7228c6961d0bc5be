"""Default templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text template. A match must include all of its distinguishing ``key_words``."""

    license: str
    key_words: str
    text: str


# Common one-line notices, by SPDX identifier.
NOTICES = (
    Template("MIT", "MIT", "Released under the MIT License"),
    Template(
        "Apache-2.0", "Apache 2", "Licensed under the Apache License, Version 2.0"
    ),
    Template("BSD-2-Clause", "BSD 2", "Licensed under the BSD 2-Clause License"),
    Template("BSD-3-Clause", "BSD 3", "Licensed under the BSD 3-Clause License"),
    Template(
        "MPL-2.0", "Mozilla 2", "Licensed under the Mozilla Public License, version 2.0"
    ),
    Template(
        "GPL-2.0", "GNU 2", "Licensed under the GNU General Public License, version 2"
    ),
    Template(
        "GPL-3.0", "GNU 3", "Licensed under the GNU General Public License, version 3"
    ),
    Template(
        "LGPL-3.0",
        "Lesser 3",
        "Licensed under the GNU Lesser General Public License, version 3",
    ),
    Template(
        "AGPL-3.0",
        "Affero 3",
        "Licensed under the GNU Affero General Public License, version 3",
    ),
    Template("CC0-1.0", "CC0", "Released under CC0 1.0"),
    Template("CC-BY-4.0", "CC BY 4", "Licensed under CC BY 4.0"),
    Template("CC-BY-SA-4.0", "CC SA 4", "Licensed under CC BY-SA 4.0"),
    Template("CC-BY-ND-4.0", "CC ND 4", "Licensed under CC BY-ND 4.0"),
    Template("CC-BY-NC-4.0", "CC NC 4", "Licensed under CC BY-NC 4.0"),
    Template("CC-BY-NC-SA-4.0", "CC NC SA 4", "Licensed under CC BY-NC-SA 4.0"),
    Template("CC-BY-NC-ND-4.0", "CC NC ND 4", "Licensed under CC BY-NC-ND 4.0"),
    Template(
        "LicenseRef-All-Rights-Reserved", "rights reserved", "All rights reserved"
    ),
)

# Terms shared by both BSD licenses, and the standard GNU license header.
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {name} Public License as published by the Free Software Foundation, either
    version {version} of the License, or (at your option) any later version."""

# Grant clauses and standard headers of common licenses, as published.
GRANTS = (
    Template(
        "MIT",
        "sublicense",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "Apache-2.0",
        "Apache 2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("BSD-2-Clause", "redistributions", _BSD_TERMS),
    Template(
        "BSD-3-Clause",
        "endorse",
        f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific
        prior written permission.""",
    ),
    Template(
        "MPL-2.0",
        "Mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("GPL-2.0", "GNU 2", _GNU_HEADER.format(name="General", version=2)),
    Template("GPL-3.0", "GNU 3", _GNU_HEADER.format(name="General", version=3)),
    Template(
        "LGPL-3.0", "Lesser 3", _GNU_HEADER.format(name="Lesser General", version=3)
    ),
    Template(
        "AGPL-3.0", "Affero 3", _GNU_HEADER.format(name="Affero General", version=3)
    ),
)

TEMPLATES = NOTICES + GRANTS

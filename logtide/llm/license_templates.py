"""Templates for public license texts and their standard notices, as ``(label, template)`` pairs.

``[[ ... ]]`` marks an optional region, and ``{{name:n}}`` is a wildcard that matches up to n words.
"""

# Short phrases that reference a license by name.
MENTIONS = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_COPYRIGHT = "[[Copyright {{holder:20}} [[All rights reserved.]]]]"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this {{work:3}} and associated
documentation files (the "{{work:1}}"), to deal in the {{work:1}} without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
{{work:1}}, and to permit persons to whom the {{work:2}} furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all
copies or substantial portions of the {{work:1}}.
THE {{work:2}} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {{holder:12}}
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE {{work:1}} OR THE USE OR OTHER DEALINGS IN THE [[SOFTWARE]] [[MATERIALS]].
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{{bullet:1}} Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
{{bullet:1}} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
{{bullet:1}} Neither the name of {{holder:12}} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY {{holder:12}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
{{holder:12}} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""

_ISC = """
Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {{holder:12}} ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{holder:12}} BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this {{work:2}} except in
compliance with the License. You may obtain a copy of the License at {{address:12}}
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
[[See the License for the specific language governing permissions and limitations under the License.]]
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
[[If a copy of the MPL was not distributed with this file, You can obtain one at {{address:4}} MPL/2.0/.]]
"""

_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as published
by the Free Software Foundation, [[either]] version {version} of the License
[[, or (at your option) any later version]].
"""

_GNU_NOTICE = (
    "under the [[terms of the]] GNU {name} License, [[version]] [[v]] {version}"
)

# Label, name and version of each GNU license.
_GNU_LICENSES = (
    ("gpl-2", "General Public", "2"),
    ("gpl-3", "General Public", "3"),
    ("lgpl-2.1", "Lesser General Public", "2.1"),
    ("lgpl-3", "Lesser General Public", "3"),
    ("agpl-3", "Affero General Public", "3"),
)

_CREATIVE_COMMONS_NOTICE = "Creative Commons Attribution{terms} [[2.0]] [[3.0]] [[4.0]] [[International]] [[Unported]] License"

# Label and additional terms of each Creative Commons license.
_CREATIVE_COMMONS_LICENSES = (
    ("cc-by", ""),
    ("cc-by-sa", "-ShareAlike"),
    ("cc-by-nd", "-NoDerivatives"),
    ("cc-by-nc", "-NonCommercial"),
    ("cc-by-nc-sa", "-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    *MENTIONS,
    ("mit", _COPYRIGHT + _MIT),
    ("bsd-2-clause", _COPYRIGHT + _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _COPYRIGHT + _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("isc", _COPYRIGHT + _ISC),
    ("apache-2", _COPYRIGHT + _APACHE_HEADER),
    ("mpl-2", _MOZILLA_HEADER),
    *(
        (label, template.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
        for template in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        (label, _CREATIVE_COMMONS_NOTICE.format(terms=terms))
        for label, terms in _CREATIVE_COMMONS_LICENSES
    ),
    ("cc-by", "CC BY 4.0"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0 [[Universal]]"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "[[Copyright {{holder:20}}]] All rights reserved."),
)

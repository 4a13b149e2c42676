"""Known licence texts and the notices that apply a licence by name.

Long texts lie in ``licences``, one file for each SPDX identifier.
"""

from __future__ import annotations

import re
from importlib.resources import files

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

{_AS_IS}"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

{_ISC_WARRANTY}"""

_ZERO_BSD = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted.

{_ISC_WARRANTY}"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

#: Headings that short licence texts carry or omit.
_TITLES = {
    "MIT": ["MIT License", "The MIT License (MIT)", "The MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
    "Unlicense": ["The Unlicense"],
}

#: Names by which notices refer to a licence, without "license" at the end.
_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "0BSD": ["0BSD", "BSD Zero Clause", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache-2.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL-1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License 2.0", "MPL-2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "Zlib": ["zlib"],
    "Unlicense": ["Unlicense"],
    "NCSA": ["University of Illinois/NCSA Open Source", "NCSA"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "OFL-1.1"],
    "Unicode-3.0": ["Unicode License v3", "Unicode-3.0"],
    "Artistic-1.0-Perl": ["Artistic-1.0-Perl"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _kind, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
                     "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    _NAMES[f"CC-{_kind}-4.0"] = [f"CC {_kind} 4.0", f"Creative Commons {_name} 4.0",
                                 f"Creative Commons {_name} 4.0 International"]
for _short, _name, _versions in [
        ("GPL", "General Public License", ["1.0", "2.0", "3.0"]),
        ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
        ("LGPL", "Library General Public License", ["2.0"]),
        ("AGPL", "Affero General Public License", ["3.0"]),
        ("GFDL", "Free Documentation License", ["1.2", "1.3"])]:
    for _version in _versions:
        _NAMES[f"{_short}-{_version}"] = [
            f"{_start}{_mark}{_number}" for _number in {_version, _version.removesuffix(".0")}
            for _start in (f"GNU {_name}", f"GNU {_short}", _short)
            for _mark in (", version ", " v", " ")] + [f"{_short}v{_version.removesuffix('.0')}"]

_SUBJECTS = ["", *(f"This {thing} is " for thing in (
    "work", "project", "software", "program", "library", "file", "code"))]


def _notices(spdx: str) -> list[str]:
    """One-line notices that apply a licence; those for later versions too count for it."""
    names = [name + end for name in _NAMES[spdx]
             for end in ([""] if "License" in name or "GNU" in name else ["", " License"])]
    return ([f"SPDX-License-Identifier: {spdx}{end}" for end in ("", "-only", "-or-later")]
            + [f"License: {name}" for name in names]
            + [f"{subject}{verb} under {terms}{name}" for subject in _SUBJECTS
               for verb in ("licensed", "released", "distributed")
               for terms in ("", "the ", "the terms of the ") for name in names])


_STREET = r"51 Franklin St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"


def _editions(text: str) -> list[str]:
    """A long text as it circulates: with each address of its publisher, and with
    or without the advice that follows its terms."""
    addressed = [text] + [re.sub(_STREET, street, text) for street in (
        "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")]
    online = re.sub(rf"write\s+to\s+the\s+Free\s+Software\s+Foundation,\s+Inc.,\s+{_STREET}",
                    "see <https://www.gnu.org/licenses/>", text)
    addressed.append(re.sub(_STREET, "<https://fsf.org/>", online).replace("Ty Coon", "Moe Ghoul"))
    addressed.append(text.replace("apache.org/licenses/\n", "apache.org/licenses/LICENSE-2.0\n"))
    end = "END OF TERMS AND CONDITIONS"
    return list(dict.fromkeys(part for t in addressed for part in (
        [t, t.split(end)[0], t.split(end)[0] + end] if end in t else [t])))


def _bulleted(text: str) -> list[str]:
    """A text with numbered conditions, and with its conditions marked by signs or letters."""
    return [text, re.sub(r"(?m)^\s*\d\. ", "* ", text),
            re.sub(r"(?m)^\s*(\d)\. ", lambda m: f"{' abc'[int(m[1])]}. ", text)]


def _known_texts() -> dict[str, list[str]]:
    texts = {"MIT": [_MIT, _MIT.replace("permission notice shall",
                                        "permission notice (including the next paragraph) shall")],
             "ISC": [_ISC], "0BSD": [_ZERO_BSD], "Apache-2.0": [_APACHE_HEADER],
             "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, "
                         "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain "
                         "one at http://mozilla.org/MPL/2.0/."]}
    for file in files("weekcast.llm").joinpath("licences").iterdir():
        spdx = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        texts.setdefault(spdx, []).extend(
            _bulleted(text) if spdx.startswith("BSD") else _editions(text))
    return {spdx: [*texts.get(spdx, []),
                   *(f"{title}\n\n{text}" for title in _TITLES.get(spdx, []) for text in texts[spdx]),
                   *_notices(spdx)] for spdx in _NAMES}


#: Texts by SPDX identifier.
LICENCES = _known_texts()

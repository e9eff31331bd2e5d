"""Wording of common licences, by label: the text itself or its standard header, and key phrases.

A text only counts as a copy where one of its key phrases stands as well, since licences borrow
whole sentences from each other.
"""

#: (label, key phrases of which a copy holds one, text)
TEXTS = [
    ("mit", ("to any person obtaining", "deal in the software"), """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software."""),
    ("isc", ("fee is hereby granted", "and or distribute this software"), """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        The software is provided "as is" and the author disclaims all warranties with regard to this software
        including all implied warranties of merchantability and fitness."""),
    ("bsd", ("source and binary forms", "binary form must reproduce"), """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. Neither the name of the copyright
        holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission."""),
    ("zlib", ("will the authors be held liable", "the origin of this software must not"), """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors
        be held liable for any damages arising from the use of this software. Permission is granted to anyone to
        use this software for any purpose, including commercial applications, and to alter it and redistribute it
        freely, subject to the following restrictions: The origin of this software must not be misrepresented;
        you must not claim that you wrote the original software. Altered source versions must be plainly marked
        as such, and must not be misrepresented as being the original software. This notice may not be removed
        or altered from any source distribution."""),
    ("bsl", ("any person or organization", "machine executable object code"), """
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license (the "Software") to use, reproduce,
        display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software,
        and to permit third-parties to whom the Software is furnished to do so, all subject to the following: The
        copyright notices in the Software and this entire statement, including the above license grant, this
        restriction and the following disclaimer, must be included in all copies of the Software, in whole or in
        part, and all derivative works of the Software, unless such copies or derivative works are solely in the
        form of machine-executable object code generated by a source language processor."""),
    ("unlicense", ("released into the public domain", "dedicate any and all copyright interest"), """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize
        copyright laws, the author or authors of this software dedicate any and all copyright interest in the
        software to the public domain."""),
    ("apache", ("apache license",), """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied."""),
    ("mpl", ("mozilla public license", "mozilla org mpl"), """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("lgpl", ("lesser general public license",), """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License,
        or (at your option) any later version."""),
]

#: Short notices, which only count word for word.
MENTIONS = [
    ("apache", "apache license"), ("bsd", "bsd license"), ("bsl", "boost software license"), ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"), ("isc", "isc license"), ("lgpl", "lesser general public license"), ("mit", "mit license"),
    ("mpl", "mozilla public license"), ("zlib", "zlib license"),
]

#: Labels by the identifier that follows "SPDX-License-Identifier:".
IDENTIFIERS = {
    "apache": "apache", "bsd": "bsd", "bsl": "bsl", "cc by": "cc-by", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl",
    "unlicense": "unlicense", "zlib": "zlib",
}

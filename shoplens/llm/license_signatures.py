"""Signatures of software and content licences, in order of priority within each level.

A signature is matched on a text's lower-case words joined by single spaces, so
"Apache License, Version 2.0" reads ``apache license version 2 0``. Each line gives
the level, the label, a word that every match contains, and a regular expression.

Levels: 1 passages of the licence text itself, 2 a licence with its version or a
tag, 3 a licence family by name, 4 notices that reserve or grant rights in general.

``<v>`` stands for an optional "version" or "v", ``<lic>`` for license or licence.
"""

from __future__ import annotations

from typing import NamedTuple

SHORT_FORMS = {"<v>": "(?:version |ver |v )?v?", "<lic>": "licen[sc]e"}

SIGNATURES = """
1 mit sublicense permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .{0,200}?sublicense and or sell copies of the software
1 mit permission permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
1 mit-0 permission permission is hereby granted free of charge .{0,400}? to permit persons to whom the software is furnished to do so the software is provided as is
1 x11 consortium except as contained in this notice the name of the x consortium shall not be used in advertising
1 isc permission permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
1 0bsd permission permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
1 hpnd permission permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
1 bsd-4-clause acknowledgement all advertising materials mentioning features or use of this software must display the following acknowledgement
1 bsd-3-clause endorse neither the name of .{1,120}? nor the names of its contributors may be used to endorse or promote products derived from this software
1 bsd-3-clause endorse the names? of .{1,120}? may not be used to endorse or promote products derived from this software
1 bsd-2-clause redistributions redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
1 bsd-2-clause redistributions redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
1 bsd redistribution redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
1 zlib misrepresented the origin of this software must not be misrepresented you must not claim that you wrote the original software
1 zlib altered altered source versions must be plainly marked as such and must not be misrepresented as being the original software
1 unlicense unencumbered this is free and unencumbered software released into the public domain
1 wtfpl fuck you just do what the fuck you want to
1 beerware beer as long as you retain this notice you can do whatever you want with this stuff .{0,200}? you can buy me a beer
1 apache-2.0 apache licensed under the apache <lic> version 2 0 the license you may not use this file except in compliance with the license
1 apache-2.0 apache you may obtain a copy of the license at https? www apache org licenses license 2 0
1 apache-2.0 contributor subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
1 apache-1.1 apache this product includes software developed by the apache software foundation
1 gpl-3.0-or-later redistribute you can redistribute it and or modify it under the terms of the gnu general public <lic> as published by the free software foundation either version 3 of the license or at your option any later version
1 gpl-2.0-or-later redistribute you can redistribute it and or modify it under the terms of the gnu general public <lic> as published by the free software foundation either version 2 of the license or at your option any later version
1 lgpl-3.0-or-later redistribute you can redistribute it and or modify it under the terms of the gnu lesser general public <lic> as published by the free software foundation either version 3
1 lgpl-2.1-or-later redistribute you can redistribute it and or modify it under the terms of the gnu lesser general public <lic> as published by the free software foundation either version 2 1
1 lgpl-2.0-or-later redistribute you can redistribute it and or modify it under the terms of the gnu library general public <lic> as published by the free software foundation either version 2
1 agpl-3.0-or-later redistribute you can redistribute it and or modify it under the terms of the gnu affero general public <lic> as published by the free software foundation either version 3
1 gpl-3.0 copyleft the gnu general public license is a free copyleft license for software and other kinds of works
1 agpl-3.0 copyleft the gnu affero general public license is a free copyleft license for software and other kinds of works
1 gpl-2.0 freedom the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended to guarantee your freedom
1 gfdl document permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation <lic>
1 mpl-2.0 mozilla this source code form is subject to the terms of the mozilla public <lic> <v>2 0
1 mpl-1.1 mozilla the contents of this file are subject to the mozilla public <lic> version 1 1
1 cddl-1.0 cddl the contents of this file are subject to the terms of the common development and distribution license .{0,60}?cddl
1 epl-1.0 eclipse this program and the accompanying materials are made available under the terms of the eclipse public <lic> v1 0
1 epl-2.0 eclipse this program and the accompanying materials are made available under the terms of the eclipse public <lic> (?:v )?v?2 0
1 bsl-1.0 boost permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license .{0,400}?boost
1 cc-by-4.0 attribution this work is licensed under (?:a |the )?creative commons attribution 4 0 international <lic>
1 cc-by-sa-4.0 sharealike this work is licensed under (?:a |the )?creative commons attribution sharealike 4 0 international <lic>
1 cc-by-nc-4.0 noncommercial this work is licensed under (?:a |the )?creative commons attribution noncommercial 4 0 international <lic>
1 cc-by-nd-4.0 noderivatives this work is licensed under (?:a |the )?creative commons attribution noderivatives 4 0 international <lic>
1 cc-by-nc-sa-4.0 sharealike this work is licensed under (?:a |the )?creative commons attribution noncommercial sharealike 4 0 international <lic>
1 cc-by-nc-nd-4.0 noderivatives this work is licensed under (?:a |the )?creative commons attribution noncommercial noderivatives 4 0 international <lic>
1 cc0-1.0 waived has waived all copyright and related or neighboring rights to
1 ofl-1.1 font this font software is licensed under the sil open font <lic> version 1 1
1 artistic-2.0 artistic everyone is permitted to copy and distribute verbatim copies of this license document .{0,200}?artistic
1 openssl openssl this product includes software developed by the openssl project for use in the openssl toolkit
1 php-3.01 php this product includes php software freely available from
1 unicode unicode permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
1 curl daniel copyright c (?:\\d+ )+daniel stenberg .{0,80}?permission to use copy modify and distribute
2 apache-2.0 apache apache (?:software )?(?:public )?<lic> <v>2(?: 0)?
2 apache-2.0 apache apache <v>2(?: 0)? <lic>
2 apache-2.0 apache apache 2(?: 0)?
2 apache-2.0 apache https? (?:www )?apache org licenses license 2 0
2 apache-1.1 apache apache (?:software )?<lic> <v>1 1
2 apache-1.0 apache apache (?:software )?<lic> <v>1 0
2 gpl-3.0-or-later general gnu general public <lic> <v>3(?: 0)? or (?:any )?later
2 gpl-3.0-or-later gpl (?:gnu )?gpl <v>3(?: 0)? or (?:any )?later
2 gpl-3.0-or-later gplv3 gplv3 or (?:any )?later
2 gpl-3.0 general (?:gnu )?general public <lic> <v>3(?: 0)?
2 gpl-3.0 gpl (?:gnu )?gpl <v>3(?: 0)?
2 gpl-3.0 gplv3 (?:gnu )?gplv3
2 gpl-3.0 gpl3 gpl3
2 gpl-2.0-or-later general gnu general public <lic> <v>2(?: 0)? or (?:any )?later
2 gpl-2.0-or-later gpl (?:gnu )?gpl <v>2(?: 0)? or (?:any )?later
2 gpl-2.0-or-later gplv2 gplv2 or (?:any )?later
2 gpl-2.0 general (?:gnu )?general public <lic> <v>2(?: 0)?
2 gpl-2.0 gpl (?:gnu )?gpl <v>2(?: 0)?
2 gpl-2.0 gplv2 (?:gnu )?gplv2
2 gpl-2.0 gpl2 gpl2
2 gpl-1.0 general (?:gnu )?general public <lic> <v>1(?: 0)?
2 lgpl-3.0 lesser (?:gnu )?lesser general public <lic> <v>3(?: 0)?
2 lgpl-3.0 lgpl (?:gnu )?lgpl <v>3(?: 0)?
2 lgpl-3.0 lgplv3 (?:gnu )?lgplv3
2 lgpl-2.1 lesser (?:gnu )?lesser general public <lic> <v>2 1
2 lgpl-2.1 lgpl (?:gnu )?lgpl <v>2 1
2 lgpl-2.1 lgplv2 (?:gnu )?lgplv2 1
2 lgpl-2.0 library (?:gnu )?library general public <lic> <v>2(?: 0)?
2 lgpl-2.0 lgpl (?:gnu )?lgpl <v>2(?: 0)?
2 agpl-3.0 affero (?:gnu )?affero general public <lic> <v>3(?: 0)?
2 agpl-3.0 agpl (?:gnu )?agpl <v>3(?: 0)?
2 agpl-3.0 agplv3 (?:gnu )?agplv3
2 agpl-1.0 affero affero general public <lic> <v>1(?: 0)?
2 gfdl-1.3 documentation (?:gnu )?free documentation <lic> <v>1 3
2 gfdl-1.2 documentation (?:gnu )?free documentation <lic> <v>1 2
2 gfdl-1.1 documentation (?:gnu )?free documentation <lic> <v>1 1
2 mpl-2.0 mozilla mozilla public <lic> <v>2(?: 0)?
2 mpl-2.0 mpl mpl <v>2(?: 0)?
2 mpl-1.1 mozilla mozilla public <lic> <v>1 1
2 mpl-1.1 mpl mpl <v>1 1
2 mpl-1.0 mozilla mozilla public <lic> <v>1 0
2 epl-2.0 eclipse eclipse public <lic> <v>2(?: 0)?
2 epl-2.0 epl epl <v>2(?: 0)?
2 epl-1.0 eclipse eclipse public <lic> <v>1(?: 0)?
2 epl-1.0 epl epl <v>1(?: 0)?
2 edl-1.0 eclipse eclipse distribution <lic> <v>1(?: 0)?
2 cddl-1.0 distribution common development and distribution <lic> <v>1 0
2 cddl-1.1 distribution common development and distribution <lic> <v>1 1
2 cddl-1.0 cddl cddl <v>1 0
2 cddl-1.1 cddl cddl <v>1 1
2 cpl-1.0 common common public <lic> <v>1 0
2 ipl-1.0 ibm ibm public <lic> <v>1 0
2 eupl-1.2 european european union public <lic> <v>1 2
2 eupl-1.1 european european union public <lic> <v>1 1
2 eupl-1.2 eupl eupl <v>1 2
2 eupl-1.1 eupl eupl <v>1 1
2 cecill-2.1 cecill cecill (?:free software )?(?:<lic> )?<v>2 1
2 cecill-b cecill cecill b
2 cecill-c cecill cecill c
2 artistic-2.0 artistic artistic <lic> <v>2(?: 0)?
2 artistic-1.0 artistic artistic <lic> <v>1(?: 0)?
2 bsl-1.0 boost boost software <lic> <v>1 0
2 busl-1.1 business business source <lic> <v>1 1
2 sspl-1.0 server server side public <lic> <v>1
2 elastic-2.0 elastic elastic <lic> <v>2(?: 0)?
2 ofl-1.1 font (?:sil )?open font <lic> <v>1 1
2 ofl-1.0 font (?:sil )?open font <lic> <v>1 0
2 osl-3.0 open open software <lic> <v>3 0
2 afl-3.0 academic academic free <lic> <v>3 0
2 afl-2.1 academic academic free <lic> <v>2 1
2 lppl-1.3c latex latex project public <lic> <v>1 3c
2 upl-1.0 universal universal permissive <lic> <v>1 0
2 psf-2.0 python python software foundation <lic> <v>2
2 php-3.01 php php <lic> <v>3 01
2 php-3.0 php php <lic> <v>3 0
2 zpl-2.1 zope zope public <lic> <v>2 1
2 zpl-2.0 zope zope public <lic> <v>2 0
2 ms-pl microsoft microsoft public <lic>
2 ms-rl microsoft microsoft reciprocal <lic>
2 qpl-1.0 q q public <lic> <v>1 0
2 apsl-2.0 apple apple public source <lic> <v>2 0
2 mulan-2.0 mulan mulan (?:psl|permissive software <lic>) <v>2
2 odbl-1.0 database open (?:data commons open )?database <lic>(?: <v>1 0)?
2 odc-by-1.0 odc odc by(?: <v>1 0)?
2 pddl-1.0 dedication public domain dedication and <lic>
2 cdla-permissive-2.0 community community data <lic> agreement permissive <v>2 0
2 cdla-permissive-1.0 community community data <lic> agreement permissive <v>1 0
2 cdla-sharing-1.0 community community data <lic> agreement sharing <v>1 0
2 ogl-3.0 government open government <lic> <v>3 0
2 ogl-2.0 government open government <lic> <v>2 0
2 etalab-2.0 ouverte (?:etalab )?licence ouverte (?:etalab )?<v>2 0
2 openrail-m openrail (?:creativeml )?openrail m
2 llama llama llama \\d (?:\\d )?community <lic>(?: agreement)?
2 bsd-4-clause bsd (?:original|old|4 clause) bsd(?: <lic>)?
2 bsd-4-clause bsd bsd 4 clause(?: <lic>)?
2 bsd-3-clause bsd (?:new|modified|revised|3 clause|three clause) bsd(?: <lic>)?
2 bsd-3-clause bsd bsd (?:3|three) clause(?: <lic>)?
2 bsd-2-clause bsd (?:simplified|freebsd|2 clause|two clause) bsd(?: <lic>)?
2 bsd-2-clause bsd bsd (?:2|two) clause(?: <lic>)?
2 0bsd bsd (?:zero clause|0 clause) bsd(?: <lic>)?
2 0bsd 0bsd 0bsd
2 mit-0 mit mit (?:0|no attribution)(?: <lic>)?
2 cc0-1.0 cc0 (?:creative commons )?cc0(?: 1 0)?(?: universal)?
2 cc0-1.0 zero creative commons zero(?: <v>1 0)?
2 cc-by-nc-sa attribution (?:creative commons )?attribution non ?commercial share ?alike(?: \\d \\d)?
2 cc-by-nc-nd attribution (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s(?: \\d \\d)?
2 cc-by-nc attribution creative commons attribution non ?commercial(?: \\d \\d)?
2 cc-by-sa attribution creative commons attribution share ?alike(?: \\d \\d)?
2 cc-by-nd attribution creative commons attribution no ?deriv(?:ative)?s(?: \\d \\d)?
2 cc-by attribution creative commons attribution(?: \\d \\d)?
2 cc-pdm creative creative commons public domain mark(?: 1 0)?
3 mit mit mit (?:style |x11 )?<lic>
3 mit mit the mit <lic>
3 mit expat expat <lic>
3 mit mit mit licensed
3 x11 x11 x11 <lic>
3 isc isc isc <lic>
3 apache apache apache (?:software )?<lic>
3 apache apache apache licensed
3 lgpl lesser (?:gnu )?lesser general public <lic>
3 lgpl library (?:gnu )?library general public <lic>
3 lgpl lgpl (?:gnu )?lgpl
3 agpl affero (?:gnu )?affero general public <lic>
3 agpl agpl (?:gnu )?agpl
3 gpl general (?:gnu )?general public <lic>
3 gpl gpl (?:gnu )?gpl(?: <lic>)?
3 gpl gnu gnu public <lic>
3 gfdl documentation (?:gnu )?free documentation <lic>
3 gfdl gfdl gfdl
3 mpl mozilla mozilla public <lic>
3 epl eclipse eclipse public <lic>
3 cddl distribution common development and distribution <lic>
3 cddl cddl cddl
3 cpl common common public <lic>
3 eupl european european union public <lic>
3 eupl eupl eupl
3 cecill cecill cecill
3 artistic artistic artistic <lic>
3 bsd bsd (?:permissive )?bsd (?:style )?<lic>
3 bsd bsd bsd licensed
3 bsl boost boost (?:software )?<lic>
3 busl business business source <lic>
3 sspl sspl sspl
3 sspl server server side public <lic>
3 elastic elastic elastic <lic>
3 ofl font (?:sil )?open font <lic>
3 osl open open software <lic>
3 afl academic academic free <lic>
3 lppl latex latex project public <lic>
3 lppl lppl lppl
3 psf python python (?:software foundation )?<lic>
3 php php php <lic>
3 zpl zope zope public <lic>
3 zlib zlib zlib (?:libpng )?<lic>
3 libpng libpng libpng <lic>
3 openssl openssl openssl <lic>
3 unlicense unlicense (?:the )?unlicense
3 wtfpl wtfpl wtfpl
3 beerware beerware beerware(?: <lic>)?
3 json json json <lic>
3 ogl government open government <lic>
3 etalab ouverte licence ouverte
3 openrail responsible responsible ai <lic>
3 creative-commons creative creative commons(?: <lic>)?
4 public-domain domain (?:released |dedicated |placed )?(?:in|into|to) the public domain
4 all-rights-reserved reserved all rights reserved
4 all-rights-reserved réservés tous droits réservés
4 all-rights-reserved vorbehalten alle rechte vorbehalten
4 all-rights-reserved reservados todos los derechos reservados
4 proprietary proprietary proprietary and confidential
4 proprietary proprietary proprietary (?:software )?<lic>
4 no-redistribution prohibited unauthori[sz]ed (?:copying|reproduction|distribution)(?: \\w+){0,5} prohibited
4 source-available source source available <lic>
4 non-commercial commercial for non commercial use only
4 permission-granted permission reproduced (?:here )?(?:with|by) (?:kind )?permission
"""

# Short names of Creative Commons licences by their conditions and versions, as in "CC BY-NC 4.0".
CC_CONDITIONS = ["by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by"]
CC_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0"]


class Signature(NamedTuple):
    """A licence ``label`` that ``pattern`` finds in texts that hold the word ``keyword``; a lower ``level`` is surer."""

    level: int
    label: str
    keyword: str
    pattern: str


def spaced(name: str) -> str:
    """A name as its words appear in a text: ``gpl-3.0`` gives ``gpl 3 0``."""
    return name.replace("-", " ").replace(".", " ")


def signatures() -> list[Signature]:
    """All signatures: the written ones, then Creative Commons short names, links and machine-readable tags."""
    written = []
    for line in SIGNATURES.strip().splitlines():
        level, label, keyword, pattern = line.split(" ", 3)
        for short, full in SHORT_FORMS.items():
            pattern = pattern.replace(short, full)
        written.append(Signature(int(level), label, keyword, pattern))
    made = []
    for conditions in CC_CONDITIONS:
        words = spaced(conditions)
        for version in CC_VERSIONS:
            label, number = f"cc-{conditions}-{version}", spaced(version)
            made.append(Signature(2, label, "cc", f"cc {words} (?:v )?{number}"))
            made.append(Signature(2, label, "creativecommons", f"creativecommons org licenses {words} {number}"))
        made.append(Signature(3, f"cc-{conditions}", "cc", f"cc {words}"))
    labels = dict.fromkeys(s.label for s in written + made if s.level < 4)
    tags = [Signature(1, label, "spdx", f"spdx <lic> identifier {spaced(label)}".replace("<lic>", "license")) for label in labels]
    return written + made + tags

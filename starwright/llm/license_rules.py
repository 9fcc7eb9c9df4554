"""Signatures of licenses and rights notices.

Each rule is a line of label, priority from 1 to 9, keyword and pattern. The
pattern sees a text's words in lower case, joined by single blanks; the keyword
is one of the words that it always matches. Names with a version or a typical
sentence of the license text rank above bare names.
"""

from __future__ import annotations

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

RULES = r"""
apache-2.0 9 apache apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
apache-2.0 9 apache apache (?:version |v ?)?2(?: 0)?(?: licen[cs]e)?
apache-2.0 9 apache apache org licenses license 2 0
apache-1.1 9 apache apache (?:software )?licen[cs]e (?:version )?1 1
apache-1.0 9 apache apache (?:software )?licen[cs]e (?:version )?1 0
apache 5 apache apache licen[cs]ed?
mit 7 mit mit licen[cs]e
mit 7 mit licen[cs]ed under (?:the )?(?:terms of the )?mit
mit 8 mit spdx license identifier mit
mit 8 mit opensource org licenses mit(?: license)?(?: php)?
mit 8 hereby permission is hereby granted free of charge to any person obtaining a copy
mit-0 9 mit mit no attribution
mit-0 9 mit mit 0 licen[cs]e
x11 8 x11 x11 licen[cs]e
expat 7 expat expat licen[cs]e
isc 7 isc isc licen[cs]e
isc 8 isc spdx license identifier isc
isc 8 hereby permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd 9 0bsd 0bsd
0bsd 9 bsd (?:zero clause|0 clause) bsd
bsd-4-clause 9 bsd (?:bsd 4 clause|4 clause bsd|original bsd|bsd four clause)(?: licen[cs]e)?
bsd-3-clause 9 bsd (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd|bsd three clause)(?: licen[cs]e)?
bsd-2-clause 9 bsd (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd bsd|bsd two clause)(?: licen[cs]e)?
bsd 6 bsd bsd (?:style )?licen[cs]ed?
bsd 7 redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause 8 endorse neither the name of .{1,120}? may be used to endorse or promote products derived from this software
bsd-4-clause 8 advertising all advertising materials mentioning features or use of this software must display
gpl-3.0-or-later 9 gpl gpl (?:v ?)?3(?: 0)? or later
gpl-3.0-or-later 9 gplv gplv 3(?: 0)? or later
gpl-3.0-or-later 9 gplv3 gplv3(?: 0)? or later
gpl-3.0-or-later 9 gpl3 gpl3(?: 0)? or later
gpl-3.0-or-later 9 gpl gpl 3 0 plus
gpl-3.0-or-later 9 license general public license (?:version |v ?)?3(?: 0)? or (?:any |at your option any )?later
gpl-3.0-only 9 gpl gpl (?:v ?)?3(?: 0)? only
gpl-3.0-only 9 gplv gplv 3(?: 0)? only
gpl-3.0-only 9 gplv3 gplv3(?: 0)? only
gpl-3.0-only 9 gpl3 gpl3(?: 0)? only
gpl-3.0 8 gpl gpl (?:version |v ?)?3(?: 0)?
gpl-3.0 8 gplv3 gplv3
gpl-3.0 8 license general public license (?:version |v ?)?3(?: 0)?
gpl-3.0 8 gpl gnu org licenses gpl 3 0(?: html)?
gpl-2.0-or-later 9 gpl gpl (?:v ?)?2(?: 0)? or later
gpl-2.0-or-later 9 gplv gplv 2(?: 0)? or later
gpl-2.0-or-later 9 gplv2 gplv2(?: 0)? or later
gpl-2.0-or-later 9 gpl2 gpl2(?: 0)? or later
gpl-2.0-or-later 9 license general public license (?:version |v ?)?2(?: 0)? or (?:any |at your option any )?later
gpl-2.0-or-later 9 license either version 2 of the license or at your option any later version
gpl-3.0-or-later 9 license either version 3 of the license or at your option any later version
gpl-2.0-only 9 gpl gpl (?:v ?)?2(?: 0)? only
gpl-2.0-only 9 gplv gplv 2(?: 0)? only
gpl-2.0-only 9 gplv2 gplv2(?: 0)? only
gpl-2.0-only 9 gpl2 gpl2(?: 0)? only
gpl-2.0 8 gpl gpl (?:version |v ?)?2(?: 0)?
gpl-2.0 8 gplv2 gplv2
gpl-2.0 8 license general public license (?:version |v ?)?2(?: 0)?
gpl-1.0 8 license general public license (?:version |v ?)?1(?: 0)?
gpl 5 gpl gnu gpl
gpl 5 gpl (?:under the|under|the) gpl
gpl 5 gpl gpl licen[cs]ed?
lgpl-3.0 9 lgpl lgpl (?:version |v ?)?3(?: 0)?
lgpl-3.0 9 lgplv3 lgplv3
lgpl-3.0 9 lesser lesser general public license (?:version |v ?)?3(?: 0)?
lgpl-2.1 9 lgpl lgpl (?:version |v ?)?2 1
lgpl-2.1 9 lesser lesser general public license (?:version |v ?)?2 1
lgpl-2.0 9 library library general public license(?: (?:version |v ?)?2(?: 0)?)?
lgpl 7 lesser lesser general public license
lgpl 6 lgpl lgpl
agpl-3.0 9 agpl agpl (?:version |v ?)?3(?: 0)?
agpl-3.0 9 agplv3 agplv3
agpl-3.0 9 affero affero general public license (?:version |v ?)?3(?: 0)?
agpl 7 affero affero general public license
agpl 6 agpl agpl
gfdl-1.3 9 documentation free documentation license (?:version |v ?)?1 3
gfdl-1.2 9 documentation free documentation license (?:version |v ?)?1 2
gfdl-1.1 9 documentation free documentation license (?:version |v ?)?1 1
gfdl 7 documentation free documentation license
gfdl 7 gfdl gfdl
cc0-1.0 9 cc0 cc0(?: 1 0)?(?: universal)?
cc0-1.0 9 publicdomain creativecommons org publicdomain zero 1 0
cc-by-nc-nd-4.0 9 cc cc by nc nd 4(?: 0)?
cc-by-nc-nd-3.0 9 cc cc by nc nd 3(?: 0)?
cc-by-nc-nd 8 cc cc by nc nd
cc-by-nc-sa-4.0 9 cc cc by nc sa 4(?: 0)?
cc-by-nc-sa-3.0 9 cc cc by nc sa 3(?: 0)?
cc-by-nc-sa 8 cc cc by nc sa
cc-by-nc-4.0 8 cc cc by nc 4(?: 0)?
cc-by-nc-3.0 8 cc cc by nc 3(?: 0)?
cc-by-nc 7 cc cc by nc
cc-by-nd-4.0 8 cc cc by nd 4(?: 0)?
cc-by-nd-3.0 8 cc cc by nd 3(?: 0)?
cc-by-nd 7 cc cc by nd
cc-by-sa-4.0 8 cc cc by sa 4(?: 0)?
cc-by-sa-3.0 8 cc cc by sa 3(?: 0)?
cc-by-sa-2.5 8 cc cc by sa 2 5
cc-by-sa-2.0 8 cc cc by sa 2 0
cc-by-sa 7 cc cc by sa
cc-by-4.0 7 cc cc by 4(?: 0)?
cc-by-3.0 7 cc cc by 3(?: 0)?
cc-by-2.5 7 cc cc by 2 5
cc-by-2.0 7 cc cc by 2 0
cc-by-nc-nd 9 creativecommons creativecommons org licenses by nc nd(?: \d \d)?
cc-by-nc-sa 9 creativecommons creativecommons org licenses by nc sa(?: \d \d)?
cc-by-nc 8 creativecommons creativecommons org licenses by nc(?: \d \d)?
cc-by-nd 8 creativecommons creativecommons org licenses by nd(?: \d \d)?
cc-by-sa 8 creativecommons creativecommons org licenses by sa(?: \d \d)?
cc-by 7 creativecommons creativecommons org licenses by(?: \d \d)?
cc-by-nc-nd 9 noncommercial attribution noncommercial no ?deriv(?:ative)?s
cc-by-nc-sa 9 noncommercial attribution noncommercial share ?alike
cc-by-nc 8 noncommercial creative commons attribution noncommercial
cc-by-nd 8 attribution creative commons attribution no ?deriv(?:ative)?s
cc-by-sa 8 attribution creative commons attribution share ?alike
cc-by 7 attribution creative commons attribution
creative-commons 4 commons creative commons(?: licen[cs]ed?)?
mpl-2.0 9 mozilla mozilla public license (?:version |v ?)?2(?: 0)?
mpl-1.1 9 mozilla mozilla public license (?:version |v ?)?1 1
mpl-1.0 9 mozilla mozilla public license (?:version |v ?)?1 0
mpl 7 mozilla mozilla public license
mpl-2.0 8 mpl mpl (?:version |v ?)?2(?: 0)?
mpl-1.1 8 mpl mpl (?:version |v ?)?1 1
epl-2.0 9 eclipse eclipse public license (?:version |v ?)?2(?: 0)?
epl-1.0 9 eclipse eclipse public license (?:version |v ?)?1(?: 0)?
epl 7 eclipse eclipse public license
epl-2.0 8 epl epl (?:version |v ?)?2(?: 0)?
edl-1.0 8 eclipse eclipse distribution license
cddl-1.1 9 cddl cddl (?:version )?1 1
cddl-1.0 9 cddl cddl (?:version )?1 0
cddl 7 cddl cddl
cddl 7 distribution common development and distribution license
cpl-1.0 8 common common public license(?: (?:version )?1 0)?
eupl-1.2 9 eupl eupl (?:version |v ?)?1 2
eupl-1.1 9 eupl eupl (?:version |v ?)?1 1
eupl 7 eupl eupl
eupl 7 european european union public licen[cs]e
artistic-2.0 9 artistic artistic licen[cs]e (?:version )?2(?: 0)?
artistic-1.0 9 artistic artistic licen[cs]e (?:version )?1(?: 0)?
artistic 7 artistic artistic licen[cs]e
perl 7 perl same terms as perl(?: itself)?
python-2.0 8 python python software foundation licen[cs]e
psf 7 psf psf licen[cs]e
php-3.01 8 php php licen[cs]e(?: (?:version |v ?)?3 0 ?1)?
ruby 8 ruby ruby licen[cs]e
zlib 8 zlib zlib(?: libpng)? licen[cs]e
libpng 8 libpng libpng licen[cs]e
bsl-1.0 9 boost boost software licen[cs]e(?: (?:version )?1 0)?
busl-1.1 9 business business source licen[cs]e(?: (?:version )?1 1)?
sspl-1.0 9 sspl sspl(?: (?:version |v ?)?1(?: 0)?)?
sspl-1.0 9 server server side public licen[cs]e
elastic-2.0 9 elastic elastic licen[cs]e(?: (?:version )?2(?: 0)?)?
unlicense 9 unlicense (?:the )?unlicense
unlicense 9 unencumbered free and unencumbered software released into the public domain
wtfpl 9 wtfpl wtfpl
wtfpl 9 fuck do what the fuck you want to public license
public-domain 6 domain (?:in|into|to) the public domain
public-domain 6 domain public domain (?:work|dedication|mark)
pddl 8 domain public domain dedication and licen[cs]e
odbl-1.0 9 odbl odbl
odbl-1.0 9 database open database licen[cs]e
odc-by-1.0 9 commons open data commons attribution licen[cs]e
ogl-uk-3.0 8 government open government licen[cs]e(?: v?3 0)?
ofl-1.1 9 ofl (?:sil )?ofl(?: 1 1)?
ofl-1.1 9 font (?:sil )?open font licen[cs]e(?: (?:version )?1 1)?
upl-1.0 8 universal universal permissive licen[cs]e
ncsa 8 ncsa (?:university of illinois )?ncsa (?:open source )?licen[cs]e
postgresql 8 postgresql postgresql licen[cs]e
openssl 8 openssl openssl licen[cs]e
curl 8 curl curl licen[cs]e
w3c 8 w3c w3c (?:software|document) (?:notice and )?licen[cs]e
unicode-dfs 8 unicode unicode (?:inc )?licen[cs]e agreement
ms-pl 8 microsoft microsoft public licen[cs]e
ms-rl 8 microsoft microsoft reciprocal licen[cs]e
osl-3.0 8 open open software licen[cs]e(?: (?:version |v ?)?3(?: 0)?)?
afl-3.0 8 academic academic free licen[cs]e(?: (?:version |v ?)?3(?: 0)?)?
apsl-2.0 8 apple apple public source licen[cs]e
ipl-1.0 8 ibm ibm public licen[cs]e
qpl-1.0 8 q q public licen[cs]e
lppl-1.3c 8 lppl lppl(?: 1 3c?)?
lppl-1.3c 8 latex latex project public licen[cs]e
nasa-1.3 8 nasa nasa open source agreement
cecill-2.1 9 cecill cecill (?:version |v ?)?2 1
cecill-b 9 cecill cecill b
cecill-c 9 cecill cecill c
cecill 7 cecill cecill
mulan-psl-2.0 9 mulan mulan (?:psl|permissive software licen[cs]e) ?v?2?
openrail 8 openrail (?:creativeml )?openrail(?: m)?
bigscience-rail 8 rail bigscience (?:bloom )?rail(?: 1 0)?
json 8 evil the software shall be used for good not evil
beerware 8 beerware beerware
beerware 8 beer you can buy me a beer in return
vim 8 vim vim licen[cs]e
tcl 8 tcl tcl tk licen[cs]e
sleepycat 8 sleepycat sleepycat licen[cs]e
sissl 8 industry sun industry standards source licen[cs]e
zpl-2.1 8 zope zope public licen[cs]e
proprietary 6 proprietary proprietary and confidential
proprietary 6 proprietary proprietary licen[cs]e
proprietary 6 confidential strictly confidential
commercial 5 commercial commercial licen[cs]e
noncommercial 6 commercial for non commercial use only
noncommercial 6 noncommercial for noncommercial use only
no-redistribution 6 reproduced may not be reproduced (?:or distributed |in any form )?without
no-redistribution 6 redistribute do not redistribute
personal-use 5 personal for personal use only
reserved 4 droits tous droits réservés
reserved 4 derechos todos los derechos reservados
reserved 4 rechte alle rechte vorbehalten
copyright 3 copyright copyright (?:c )?(?:19|20)\d\d
spdx 2 spdx spdx license identifier
"""

"""Signatures of licences, hand-written for texts reduced to lower-case words between single spaces.

One rule a line: strength, label, a literal that every match contains, and the
pattern. 9 is a grant or an identifier that leaves no doubt, 7 a licence's text,
5 its name with a version, 3 a name alone. Earlier rules win among equals.
"""

RULES = r"""
9 mit | under the mit | (?:released|licensed|distributed|available|published|provided)? ?under the mit(?: x11| expat)? licen[sc]e
9 mit | identifier mit | spdx license identifier mit
7 mit | deal in the software without restriction | to deal in the software without restriction including without limitation the rights to use copy modify merge publish
7 mit | free of charge to any person obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software
7 mit | shall be included in all copies or substantial | above copyright notice and this permission notice shall be included in all copies or substantial portions
5 mit | opensource org licenses mit | opensource org licenses mit
5 mit | mit licensed | mit licensed
3 mit | mit licen | (?:the )?mit licen[sc]e
5 mit-0 | mit no attribution | mit no attribution(?: licen[sc]e)?
9 mit-0 | identifier mit 0 | spdx license identifier mit 0
3 x11 | x11 license | x11 license
3 expat | expat license | expat license
9 apache-2 | apache license version 2 | licensed under the apache license version 2(?: 0)?
9 apache-2 | identifier apache 2 0 | spdx license identifier apache 2 0
7 apache-2 | compliance with the license you may obtain | you may not use this file except in compliance with the license you may obtain a copy
7 apache-2 | terms and conditions for use reproduction and distribution | terms and conditions for use reproduction and distribution 1 definitions
7 apache-2 | without warranties or conditions of any kind | as is basis without warranties or conditions of any kind either express or implied
5 apache-2 | apache license | apache license(?: version| v)? 2(?: 0)?
5 apache-2 | apache org licenses license 2 0 | (?:www )?apache org licenses license 2 0
5 apache-2 | apache 2 | apache 2(?: 0)? licen[sc]ed?
5 apache-1.1 | apache software license | apache software license version 1 1
9 apache-1.1 | identifier apache 1 1 | spdx license identifier apache 1 1
3 apache | apache licen | (?:the )?apache licen[sc]e
3 apache | apache software license | apache software license
9 gpl-3 | gnu general public license | (?:licensed|released|distributed|available) under (?:the terms of )?the gnu general public license(?: as published by the free software foundation)?(?: either)?(?: gpl)? (?:version|v) ?3(?: 0)?
9 gpl-3 | identifier gpl 3 0 | spdx license identifier gpl 3 0(?: only| or later)?
7 gpl-3 | either version 3 of the license | free software foundation either version 3 of the license or at your option any later version
5 gpl-3 | gnu general public license | gnu general public license (?:version|v) ?3(?: 0)?
5 gpl-3 | gpl | (?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?
5 gpl-3 | gplv3 | (?:gnu )?gplv3
9 gpl-2 | gnu general public license | (?:licensed|released|distributed|available) under (?:the terms of )?the gnu general public license(?: as published by the free software foundation)?(?: either)?(?: gpl)? (?:version|v) ?2(?: 0)?
9 gpl-2 | identifier gpl 2 0 | spdx license identifier gpl 2 0(?: only| or later)?
7 gpl-2 | either version 2 of the license | free software foundation either version 2 of the license or at your option any later version
5 gpl-2 | gnu general public license | gnu general public license (?:version|v) ?2(?: 0)?
5 gpl-2 | gpl | (?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?
5 gpl-2 | gplv2 | (?:gnu )?gplv2
5 gpl-1 | gnu general public license | gnu general public license (?:version|v) ?1(?: 0)?
7 gpl | redistribute it and or modify it under the terms of the gnu general | redistribute it and or modify it under the terms of the gnu general public license
7 gpl | received a copy of the gnu general public license | you should have received a copy of the gnu general public license
3 gpl | gnu general public licen | gnu general public licen[sc]e
3 gpl | gnu gpl | gnu gpl
9 lgpl-3 | identifier lgpl 3 0 | spdx license identifier lgpl 3 0(?: only| or later)?
5 lgpl-3 | gnu lesser general public license | gnu lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?
5 lgpl-3 | lgpl | (?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?
9 lgpl-2.1 | identifier lgpl 2 1 | spdx license identifier lgpl 2 1(?: only| or later)?
5 lgpl-2.1 | gnu lesser general public license | gnu lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2 1
5 lgpl-2.1 | lgpl | (?:gnu )?lgpl ?(?:version |v ?)?2 1
5 lgpl-2 | gnu library general public license | gnu library general public license(?: version 2(?: 0)?)?
3 lgpl | gnu lesser general public licen | gnu lesser general public licen[sc]e
3 lgpl | gnu lgpl | gnu lgpl
9 agpl-3 | identifier agpl 3 0 | spdx license identifier agpl 3 0(?: only| or later)?
5 agpl-3 | gnu affero general public license | gnu affero general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?
5 agpl-3 | agpl | (?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?
3 agpl | affero general public licen | (?:gnu )?affero general public licen[sc]e
9 gfdl | gnu free documentation license | under the terms of the gnu free documentation license(?: version 1 [123])?
3 gfdl | gnu free documentation licen | gnu free documentation licen[sc]e
9 bsd-3-clause | identifier bsd 3 clause | spdx license identifier bsd 3 clause
7 bsd-3-clause | endorse or promote products derived from this software | (?:may|to) be used to endorse or promote products derived from this software without specific prior written permission
5 bsd-3-clause | bsd 3 clause | bsd 3 clause(?: licen[sc]e)?
5 bsd-3-clause | 3 clause bsd | 3 clause bsd(?: licen[sc]e)?
5 bsd-3-clause | bsd | (?:new|modified|revised) bsd licen[sc]e
9 bsd-2-clause | identifier bsd 2 clause | spdx license identifier bsd 2 clause
5 bsd-2-clause | bsd 2 clause | bsd 2 clause(?: licen[sc]e)?
5 bsd-2-clause | 2 clause bsd | 2 clause bsd(?: licen[sc]e)?
5 bsd-2-clause | bsd | (?:simplified|freebsd) bsd licen[sc]e
9 bsd-4-clause | identifier bsd 4 clause | spdx license identifier bsd 4 clause
7 bsd-4-clause | all advertising materials mentioning features | all advertising materials mentioning features or use of this software must display
5 bsd-4-clause | bsd | (?:original|old|4 clause) bsd licen[sc]e
9 0bsd | identifier 0bsd | spdx license identifier 0bsd
5 0bsd | zero clause bsd | zero clause bsd(?: licen[sc]e)?
7 bsd | redistribution and use in source and binary forms | redistribution and use in source and binary forms with or without modification are permitted
7 bsd | redistributions of source code must retain | redistributions of source code must retain the above copyright notice
9 bsd | bsd | (?:released|licensed|distributed|available) under (?:the|a) bsd(?: style)? licen[sc]e
3 bsd | bsd licen | bsd licen[sc]e
3 bsd | bsd style licen | bsd style licen[sc]e
9 mpl-2 | mozilla public license | subject to the terms of the mozilla public license v(?:ersion)? 2 0
9 mpl-2 | identifier mpl 2 0 | spdx license identifier mpl 2 0
5 mpl-2 | mozilla public license | mozilla public license(?: version| v)? ?2(?: 0)?
5 mpl-2 | mozilla org mpl 2 0 | mozilla org mpl 2 0
5 mpl-1.1 | mozilla public license | mozilla public license(?: version| v)? ?1 1
9 mpl-1.1 | identifier mpl 1 1 | spdx license identifier mpl 1 1
3 mpl | mozilla public licen | mozilla public licen[sc]e
9 epl-2 | identifier epl 2 0 | spdx license identifier epl 2 0
5 epl-2 | eclipse public license | eclipse public license(?: version| v)? ?2(?: 0)?
9 epl-1 | identifier epl 1 0 | spdx license identifier epl 1 0
5 epl-1 | eclipse public license | eclipse public license(?: version| v)? ?1(?: 0)?
3 epl | eclipse public licen | eclipse public licen[sc]e
5 edl-1 | eclipse distribution license | eclipse distribution license(?: version| v)? ?1(?: 0)?
9 cddl-1 | identifier cddl 1 0 | spdx license identifier cddl 1 0
5 cddl-1.1 | common development and distribution license | common development and distribution license(?: cddl)?(?: version| v)? ?1 1
5 cddl-1 | common development and distribution license | common development and distribution license(?: cddl)?(?: version| v)? ?1 0
3 cddl | common development and distribution licen | common development and distribution licen[sc]e
5 cpl-1 | common public license | common public license(?: version| v)?(?: 1 0)?
5 cpal-1 | common public attribution license | common public attribution license(?: version 1 0)?
5 ipl-1 | ibm public license | ibm public license(?: version 1 0)?
9 eupl-1.2 | identifier eupl 1 2 | spdx license identifier eupl 1 2
5 eupl-1.2 | european union public licen | european union public licen[sc]e(?: eupl)?(?: version| v)? ?1 2
5 eupl-1.2 | eupl | eupl v? ?1 2
3 eupl | european union public licen | european union public licen[sc]e
9 isc | identifier isc | spdx license identifier isc
7 isc | permission to use copy modify and or distribute this software | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
5 isc | isc licen | (?:the )?isc licen[sc]ed?
9 zlib | identifier zlib | spdx license identifier zlib
7 zlib | the origin of this software must not be misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
7 zlib | altered source versions must be plainly marked | altered source versions must be plainly marked as such
5 zlib | zlib | zlib(?: libpng)? licen[sc]e
5 libpng | libpng license | libpng license(?: version 2)?
9 bsl-1 | identifier bsl 1 0 | spdx license identifier bsl 1 0
5 bsl-1 | boost software license | boost software license(?: version 1 0)?
9 unlicense | identifier unlicense | spdx license identifier unlicense
7 unlicense | released into the public domain | this is free and unencumbered software released into the public domain
5 unlicense | unlicense | (?:under the |the )unlicense
5 unlicense | unlicense org | unlicense org
9 wtfpl | identifier wtfpl | spdx license identifier wtfpl
5 wtfpl | what the fuck you want to public license | do what the fuck you want to public license
5 wtfpl | wtfpl | wtfpl
9 cc0 | identifier cc0 1 0 | spdx license identifier cc0 1 0
9 cc0 | creativecommons org publicdomain zero | creativecommons org publicdomain zero 1 0
5 cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
5 cc0 | creative commons zero | creative commons zero(?: v?1 0)?(?: universal)?
7 cc0 | waived all copyright and related | has waived all copyright and related or neighboring rights
9 cc-by-nc-nd | creativecommons org licenses by nc nd | creativecommons org licenses by nc nd(?: [1234] 0)?
9 cc-by-nc-sa | creativecommons org licenses by nc sa | creativecommons org licenses by nc sa(?: [1234] 0)?
9 cc-by-nc | creativecommons org licenses by nc | creativecommons org licenses by nc(?: [1234] 0)?
9 cc-by-nd | creativecommons org licenses by nd | creativecommons org licenses by nd(?: [1234] 0)?
9 cc-by-sa | creativecommons org licenses by sa | creativecommons org licenses by sa(?: [1234] 0)?
9 cc-by | creativecommons org licenses by | creativecommons org licenses by(?: [1234] 0)?
9 cc-by-nc-nd | cc by nc nd | (?:licensed |released |available |published )?under (?:a |the )?cc by nc nd(?: [1234] 0)?
9 cc-by-nc-sa | cc by nc sa | (?:licensed |released |available |published )?under (?:a |the )?cc by nc sa(?: [1234] 0)?
9 cc-by-nc | cc by nc | (?:licensed |released |available |published )?under (?:a |the )?cc by nc(?: [1234] 0)?
9 cc-by-nd | cc by nd | (?:licensed |released |available |published )?under (?:a |the )?cc by nd(?: [1234] 0)?
9 cc-by-sa | cc by sa | (?:licensed |released |available |published )?under (?:a |the )?cc by sa(?: [1234] 0)?
9 cc-by | cc by | (?:licensed |released |available |published )?under (?:a |the )?cc by(?: [1234] 0)
5 cc-by-nc-nd | cc by nc nd | cc by nc nd(?: [1234] 0)?
5 cc-by-nc-sa | cc by nc sa | cc by nc sa(?: [1234] 0)?
5 cc-by-nc | cc by nc | cc by nc(?: [1234] 0)?
5 cc-by-nd | cc by nd | cc by nd(?: [1234] 0)?
5 cc-by-sa | cc by sa | cc by sa(?: [1234] 0)?
5 cc-by | cc by | cc by [1234] 0
7 cc-by-nc-nd | creative commons attribution | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1234] 0)?(?: international| unported)?
7 cc-by-nc-sa | creative commons attribution | creative commons attribution non ?commercial share ?alike(?: [1234] 0)?(?: international| unported)?
7 cc-by-nc | creative commons attribution | creative commons attribution non ?commercial(?: [1234] 0)?(?: international| unported)?
7 cc-by-nd | creative commons attribution | creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1234] 0)?(?: international| unported)?
7 cc-by-sa | creative commons attribution | creative commons attribution share ?alike(?: [1234] 0)?(?: international| unported)?
7 cc-by | creative commons attribution | creative commons attribution(?: [1234] 0)?(?: international| unported)?(?: licen[sc]e)?
3 creative-commons | creative commons licen | (?:a )?creative commons licen[sc]e
9 odbl-1 | opendatacommons org licenses odbl | opendatacommons org licenses odbl(?: 1 0)?
5 odbl-1 | open database license | open database license(?: odbl)?(?: v?1 0)?
5 odc-by-1 | open data commons attribution license | open data commons attribution license(?: v?1 0)?
5 pddl-1 | public domain dedication and license | (?:open data commons )?public domain dedication and license(?: pddl)?(?: v?1 0)?
5 cdla-permissive | community data license agreement permissive | community data license agreement permissive(?: version)?(?: [12] 0)?
5 cdla-sharing | community data license agreement sharing | community data license agreement sharing(?: version)?(?: 1 0)?
5 ogl-uk-3 | open government licen | open government licen[sc]e(?: version| v)? ?3(?: 0)?
3 ogl-uk | open government licen | open government licen[sc]e
9 artistic-2 | identifier artistic 2 0 | spdx license identifier artistic 2 0
5 artistic-2 | artistic license | artistic license(?: version| v)? ?2(?: 0)?
3 artistic | artistic license | (?:the |perl )artistic license
5 perl | same terms as perl itself | under the same terms as perl itself
9 psf-2 | identifier psf 2 0 | spdx license identifier psf 2 0
5 psf-2 | python software foundation license | python software foundation license(?: version 2)?
5 psf-2 | psf license | psf license(?: agreement)?(?: for python)?
5 cnri-python | cnri license agreement | cnri license agreement
5 php-3 | php license | php license(?: version)?(?: 3(?: 0[01])?)?
3 ruby | ruby license | (?:the )?ruby license
5 zend-2 | zend engine license | zend engine license(?: version 2 00)?
5 tcl | tcl tk license | tcl tk license
5 openssl | openssl license | openssl license
7 openssl | developed by the openssl project | includes software developed by the openssl project for use in the openssl toolkit
5 ssleay | original ssleay license | original ssleay license
5 curl | curl license | curl license
5 icu | icu license | icu license
5 unicode-dfs | unicode | unicode (?:inc )?license agreement data files and software
5 unicode-3 | unicode license v3 | unicode license v3
5 w3c | w3c software | w3c software (?:notice )?(?:and )?(?:document )?(?:notice and )?license
5 ofl-1.1 | sil open font license | sil open font license(?: version)?(?: 1 1)?
9 ofl-1.1 | identifier ofl 1 1 | spdx license identifier ofl 1 1
7 ofl-1.1 | reserved font name | with reserved font name
5 ubuntu-font | ubuntu font licen | ubuntu font licen[sc]e(?: version)?(?: 1 0)?
5 bitstream-vera | bitstream vera | bitstream vera(?: fonts)? copyright
5 ms-pl | microsoft public license | microsoft public license(?: ms pl)?
9 ms-pl | identifier ms pl | spdx license identifier ms pl
5 ms-rl | microsoft reciprocal license | microsoft reciprocal license(?: ms rl)?
5 apsl-2 | apple public source license | apple public source license(?: version)?(?: 2 0)?
5 osl-3 | open software license | open software license(?: version| v)?(?: 3 0)?
5 afl-3 | academic free license | academic free license(?: version| v)?(?: 3 0)?
5 ecl-2 | educational community license | educational community license(?: version)?(?: 2 0)?
5 ncsa | university of illinois | university of illinois(?: ncsa)? open source license
5 upl-1 | universal permissive license | universal permissive license(?: upl)?(?: version| v)?(?: 1 0)?
5 sleepycat | sleepycat license | sleepycat license
5 qpl-1 | q public license | q public license(?: version)?(?: 1 0)?
5 lppl-1.3 | latex project public license | latex project public license(?: lppl)?(?: version)?(?: 1 3c?)?
5 cecill-2.1 | cecill | cecill(?: free software)? license agreement(?: version)?(?: 2 1)?
3 cecill | cecill licen | cecill licen[sc]e
5 mulan-2 | mulan psl v2 | mulan psl v2
5 mulan-2 | mulan permissive software license | mulan permissive software license(?: version 2| v2)?
5 blueoak-1 | blue oak model license | blue oak model license(?: 1 0 0)?
5 vim | vim license | (?:the )?vim license
5 beerware | beer ware license | the beer ware license
5 json | shall be used for good not evil | the software shall be used for good not evil
9 elastic-2 | elastic license | elastic license(?: version)? 2(?: 0)?
5 elastic | elastic license | elastic license
9 sspl-1 | server side public license | server side public license(?: version| v)?(?: 1)?
5 busl-1.1 | business source license | business source license(?: version)?(?: 1 1)?
5 polyform-noncommercial | polyform noncommercial license | polyform noncommercial license(?: 1 0 0)?
5 polyform-small-business | polyform small business license | polyform small business license(?: 1 0 0)?
5 commons-clause | commons clause | commons clause license condition(?: v?1 0)?
5 prosperity | prosperity public license | prosperity public license(?: 3 0 0)?
5 openrail-m | rail m | (?:creativeml |bigscience |bigcode )?open ?rail m(?: licen[sc]e)?
5 rail | responsible ai license | responsible ai license
5 llama-2 | llama 2 community license | llama 2 community license(?: agreement)?
5 llama-3 | llama 3 | (?:meta )?llama 3(?: [123])? community license(?: agreement)?
5 gemma | gemma terms of use | gemma terms of use
7 public-domain | dedicated to the public domain | (?:is |been |hereby )?dedicated to the public domain
7 public-domain | placed in the public domain | (?:is |been |hereby )?placed in the public domain
5 public-domain | is in the public domain | is in the public domain
5 all-rights-reserved | all rights reserved | all rights reserved
7 proprietary | confidential and proprietary | (?:is |are )?confidential and proprietary(?: information)?
7 proprietary | unauthorized copying of this file | unauthorized copying of this file via any medium is strictly prohibited
5 proprietary | may not be reproduced | may not be reproduced (?:or distributed |in any form )?without (?:the )?(?:prior |express )?(?:written )?permission
5 proprietary | proprietary license | proprietary license
5 eula | end user license agreement | end user license agreement
3 other | identifier licenseref | spdx license identifier licenseref(?: [a-z0-9]+)?
3 other | licensed under the | licensed under the (?:[a-z0-9]+ ){1,5}licen[sc]e
"""

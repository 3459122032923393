"""Ordinary long tokens: identifiers, paths and rules, as examples of what no credential looks like."""

from __future__ import annotations

from collections.abc import Iterator

WORDS = (
    "abstract access account action active adapter address admin agent alert allow amount api app "
    "archive array async attribute audio auth auto backup balance base batch binary block body "
    "boolean border bottom bucket buffer build builder button byte cache calculate call cancel "
    "card category center change channel check child class clean client clock close cloud code "
    "collection color column command comment common compare complete component config connect "
    "container content context control convert copy core count create current custom data date "
    "debug default delete delivery depth detail device dialog direct disable display document "
    "domain double download driver dynamic edit element email empty enable encode end engine "
    "entity entry error event example exchange execute exit expand export extension external "
    "fail feature fetch field file filter final find first flag float folder font format forward "
    "frame free from full function gateway generate get global graph grid group handler has hash "
    "header health height hidden history home host http icon id image import in index info init "
    "inline inner input insert instance integer internal interface invalid is item iterator job "
    "join json key label language last layer layout left length level library limit line link "
    "list load local location lock log long loop machine main manager map mask match matrix max "
    "media member memory menu merge message meta method metric min mode model modify module "
    "monitor month mouse move multi name native network new next node not notify null number "
    "object of offset on open operation option order origin output override owner package page "
    "panel parent parse partition path pattern pending person phone pixel player plugin point "
    "policy pool port position post prefix present price print priority private process product "
    "profile project property protocol provider public query queue quick random range rate read "
    "record refresh region register release remote remove render replace report request required "
    "reset resize resource response result return right role root route row rule run sample save "
    "scale schedule schema scope screen script search second section select send sequence server "
    "service session set setting setup shadow shape shared shift show size sort source space "
    "split stack start state static status step storage store stream string style submit success "
    "support switch symbol sync system tab table tag target task template test text theme thread "
    "time title to toggle top total track transaction transfer transform tree trigger type unique "
    "unit unknown up update upload url user util valid validate value vector verify version video "
    "view visible wait warning watch web weight width window with word work worker wrapper write "
    "xml year zone"
).split()
PATHS = (
    "/usr/bin/env /usr/lib/python3/site-packages /var/log/nginx/access /etc/init /home/user/docs "
    "/opt/tools/bin /tmp/build /proc/sys/net/ipv4 src/main/java/com/example/ src/test/resources/ "
    "org/apache/commons/ node_modules/lib/dist/ assets/images/icons/ lib/x86_64-linux-gnu/ "
    "en/docs/v2/guide/ wp-content/uploads/2019/07/ 2020-01-31 1999-12-24 application/json "
    "image/png text/html ISO-8859-1 UTF-8 and/or"
).split()
RULES = "-=_/+"


def ordinary() -> Iterator[str]:
    """The examples: the words joined in the usual styles, the paths, and lines of one character."""
    n = len(WORDS)
    for i in range(8 * n):
        parts = [WORDS[i % n], WORDS[(7 * i + i // n + 3) % n], WORDS[(13 * i + 5 * (i // n) + 1) % n]]
        capital = "".join(w.capitalize() for w in parts)
        yield from ("_".join(parts), "_".join(parts).upper(), capital, parts[0] + capital)
        yield from ("-".join(parts), "/" + "/".join(parts), f"{'_'.join(parts)}_{i % 100}")
    for _ in range(n // 4):
        yield from PATHS
    for mark in RULES:
        yield mark * 5 * n

"""Small invented web pages with their main text marked, to train the extraction model.

``data-main`` marks an element whose text is wanted, ``data-main=no`` a part inside
it that isn't.  Words are placeholders: only structure and names matter.
"""

S = "The river rose slowly through the night, and by morning the lower fields were under water."
L = f"{S} Nobody in the village had seen it so high since the old bridge was built. {S}"
M = "Prices were checked twice."

PAGES = (
    f"""<body><nav><ul><li><a href=a>Home</a></li><li><a href=b>World</a></li><li><a href=c>Sport</a></li></ul></nav>
<div class="ad">Buy two, pay for one.</div><article data-main><h1>River floods fields</h1><p><b>{S}<br><p>{L}</p><p>{M}</p>
<p>{L}</p></article><footer>&copy; site.example &middot; {S}</footer></body>""",
    f"""<body><nav><a href=a>Start</a><a href=b>News</a></nav><div class=ad>{S}</div><article data-main><h1>Short</h1><p>{M}</p><p>Yes.</p></article>
<footer>{L}</footer></body>""",
    f"""<body><header class="site-header"><div class="logo"><a href=/>The Daily</a></div><p>News since 1901</p></header>
<div id="content" data-main><h2>A dry summer</h2><p>{L}</p><ul><li>{M}</li><li>Wells ran dry.</li></ul><blockquote>{S}</blockquote>
<div class="share-buttons" data-main=no><a href=x>Share</a> <a href=y>Tweet</a></div><p>{S}</p></div>
<div class="sidebar"><h3>Most read</h3><ul><li><a href=1>{M}</a></li><li><a href=2>{S}</a></li></ul></div>
<div id="footer"><p>All rights reserved. {S}</p></div></body>""",
    f"""<body><div class="cookie-notice"><p>We use cookies. {S}</p><button>Accept</button></div><main><article data-main>
<header><h1>On bread</h1></header><section><h2>Flour</h2><p>{L}</p></section><section><h2>Water</h2><p>{M}</p><pre>500 g flour</pre></section>
<aside class="related" data-main=no><h4>Related</h4><p><a href=q>{S}</a></p></aside></article>
<section class="comments"><h3>2 comments</h3><div class="comment"><p>{S} I disagree.</p></div><div class="comment"><p>{L}</p></div>
<form><p>Leave a reply</p><label>Name</label><input></form></section></main><footer><p>{S}</p></footer></body>""",
    f"""<body><div class="menu"><a href=1>One</a> | <a href=2>Two</a></div><div class="post"><div class="entry-content" data-main>
<p>{S}</p><p>{L}</p><table><tr><td>Wheat</td><td>12</td></tr><tr><td>Rye</td><td>9</td></tr></table><p>{M}</p>
<div class="advert" data-main=no><p>{S}</p></div><p>{L}</p></div></div>
<div id="comments"><ol><li><p>{L}</p></li><li><p>{M}</p></li></ol></div><div class="newsletter"><p>Subscribe to our letter. {S}</p></div></body>""",
    f"""<body><div role=banner class="top-bar"><span>Log in</span></div><div class="breadcrumb"><a href=a>Home</a> &gt; <a href=b>Guides</a></div>
<main data-main><h1>How to mend a net</h1><p>{L}</p><h2>Knots</h2><p>{M}</p><dl><dt>Sheet bend</dt><dd>{S}</dd></dl><figure><figcaption>{M}</figcaption></figure></main>
<aside><p>{L}</p></aside><div class="banner promo"><p>{S}</p></div><footer><ul><li><a href=c>Contact</a></li></ul></footer></body>""",
    f"""<body><h1 data-main>Plain page</h1><p data-main>{L}</p><p data-main>{M}</p><p data-main>{S}</p><div class="footer">{M}</div></body>""",
    f"""<body><div class="notice alert"><p>{S}</p></div><form action=s><p>Search the archive</p><label>Query</label></form><div class="story" data-main>
<h1>The mill</h1><p>{M}</p><p>{L}</p></div><div class="reader-comments"><p>{L}</p><p>{S}</p></div><div class="social"><a href=f>Follow us</a></div></body>""",
)

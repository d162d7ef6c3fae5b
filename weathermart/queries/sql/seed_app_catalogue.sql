SELECT app, category, rating, reviews, installs, type, price, content_rating, genres
FROM {{_first_listings}}
QUALIFY export_no = min(export_no) OVER ()

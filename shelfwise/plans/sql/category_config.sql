-- The collection categories: search-list kind, feed title and feed window in days.
SELECT * FROM (VALUES
  ('adult-audiobooks', 'isbn', NULL, NULL), ('adult-biographies', 'isbn', 'Adult Biographies', 30),
  ('adult-cds', 'upc', 'Adult CDs', 30), ('computer-books', 'isbn', 'Computer Books', 30),
  ('adult-dvds', 'upc', NULL, NULL), ('adult-feature-dvds', NULL, 'Adult Feature DVDs', 30),
  ('adult-fiction-audiobooks', NULL, 'Adult Fiction Audiobooks', 30), ('adult-fiction', 'isbn', 'Adult Fiction', 30),
  ('adult-graphic-novels', NULL, 'Adult Graphic Novels', 90), ('large-type-books', 'isbn', 'Large Type Books', 30),
  ('adult-mysteries', 'isbn', 'Adult Mysteries', 30), ('adult-nonfiction-audiobooks', NULL, 'Adult Nonfiction Audiobooks', 45),
  ('adult-nonfiction', 'isbn', 'Adult Nonfiction', 30), ('adult-nonfiction-dvds', NULL, 'Adult Nonfiction DVDs', 90),
  ('adult-romances', 'isbn', 'Adult Romances', 30), ('adult-science-fiction', 'isbn', 'Adult Science Fiction', 30),
  ('adult-reference-books', NULL, 'Adult Reference Books', 60), ('blu-rays', NULL, 'Blu-rays', 60),
  ('graphic-novels', 'isbn', NULL, NULL), ('junior-high-fiction', 'isbn', 'Junior High Fiction', 60),
  ('teen-fiction', 'isbn', 'Teen Fiction', 60), ('teen-graphic-novels-manga', NULL, 'Teen Graphic Novels & Manga', 90),
  ('teen-video-games', NULL, 'Teen Video Games', 90), ('tv-series-dvds', NULL, 'TV Series', 60),
  ('video-games', 'upc', NULL, NULL), ('youth-audio', 'isbn', NULL, NULL),
  ('youth-biographies', NULL, 'Youth Biographies', 90), ('youth-dvds', 'upc', NULL, NULL),
  ('youth-easy-readers', NULL, 'Youth Easy Readers', 90), ('youth-feature-dvds', NULL, 'Youth Feature DVDs', 60),
  ('youth-fiction-audiobooks', NULL, 'Youth Fiction Audiobooks', 90), ('youth-fiction', 'isbn', 'Youth Fiction', 30),
  ('youth-nonfiction', 'isbn', 'Youth Nonfiction', 30), ('youth-picture-books', 'isbn', 'Youth Picture Books', 30),
  ('youth-video-games', NULL, 'Youth Video Games', 90)
) AS t(category, list_kind, feed_title, feed_days)

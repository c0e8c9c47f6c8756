-- Split from the md5 of seed and id.
SELECT seq, id, CASE WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 9000 THEN 'val' ELSE 'test' END AS split FROM posts

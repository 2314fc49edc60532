-- Short key and person label of every gallery photo.
SELECT path, 'gallery/' || substr(path, length('hdfs:///user/faces/gallery/') + 1) AS key, CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$', 1) END AS label
FROM photo_files
WHERE starts_with(path, 'hdfs:///user/faces/gallery/')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
  AND contains(regexp_extract(path, '[^/]*$'), '.')
  AND lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) IN ('jpg', 'jpeg', 'png')
  AND length > 0

-- Non-empty image files below the gallery root.
SELECT path, length, modification_time FROM photo_files
WHERE starts_with(path, 'hdfs:///user/faces/gallery/')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
  AND contains(regexp_extract(path, '[^/]*$'), '.')
  AND lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) IN ('jpg', 'jpeg', 'png')
  AND length > 0

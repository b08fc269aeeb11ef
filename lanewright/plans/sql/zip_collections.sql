SELECT item, dest, source, 'COLL3ZIPCODE' AS sourcing FROM (${stream_zip_collections})

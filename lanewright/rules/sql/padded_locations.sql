SELECT loc, loc_type, lpad(postalcode, 5, '0') AS pc FROM loc_master

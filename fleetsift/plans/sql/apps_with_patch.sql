SELECT * FROM {apps} WHERE product_hash IN (SELECT product_hash FROM {patch_tags} WHERE has_patch)

SELECT product_hash FROM installed_software WHERE list_contains(hashtags, '#has_patch')

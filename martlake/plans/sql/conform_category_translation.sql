SELECT * FROM c_translation

-- Markdown and Python files (exact lower-case extension), each whole.
SELECT path, CASE WHEN suffix(path, '.md') THEN 'md' ELSE 'py' END AS kind, content
FROM doc_files WHERE suffix(path, '.md') OR suffix(path, '.py')
